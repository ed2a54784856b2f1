WITH live AS (
    SELECT supplier,
           external_id,
           nullif(payload ->> 'sku', '') AS sku,
           nullif(payload ->> 'manufacturer_sku', '') AS manufacturer_sku,
           nullif(payload ->> 'brand', '') AS brand
    FROM stored_products
    WHERE NOT missing
), pairs AS (
    SELECT a.supplier,
           a.external_id,
           b.supplier AS candidate_supplier,
           b.external_id AS candidate_id,
           coalesce(a.sku = b.sku, false) AS same_sku,
           coalesce(a.brand = b.brand AND a.manufacturer_sku = b.manufacturer_sku, false)
               AS same_maker_sku,
           coalesce(a.brand <> b.brand, false) AS brand_conflict,
           if(same_sku, 1e0, 0) + if(same_maker_sku, 0.8e0, 0) - if(brand_conflict, 0.7e0, 0)
               AS score
    FROM (SELECT a, b FROM live a JOIN live b USING (sku)
          UNION
          SELECT a, b FROM live a JOIN live b USING (brand, manufacturer_sku))
    WHERE a.supplier <> b.supplier
), best AS (
    SELECT * FROM pairs QUALIFY score = max(score) OVER (PARTITION BY supplier, external_id)
)
SELECT supplier,
       external_id,
       CASE WHEN coalesce(max(score), 0) < 0.8e0 THEN 'UNSETTLED'
            WHEN count(score) = 1 THEN 'MATCH'
            ELSE 'MANUAL_REVIEW' END AS decision,
       max(score) AS confidence,
       if(decision = 'MATCH', min(candidate_supplier), NULL) AS canonical_supplier,
       if(decision = 'MATCH', min(candidate_id), NULL) AS canonical_id,
       count(score) AS candidate_count
FROM live
LEFT JOIN best USING (supplier, external_id)
GROUP BY supplier, external_id
