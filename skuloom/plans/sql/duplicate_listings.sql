WITH live AS (
    SELECT supplier,
           external_id,
           nullif(payload ->> 'sku', '') AS sku,
           nullif(payload ->> 'brand', '') AS brand
    FROM stored_products
    WHERE NOT missing
)
SELECT supplier,
       sku,
       count(*) AS listings,
       list(external_id ORDER BY external_id) AS external_ids,
       count(DISTINCT brand) AS brands,
       CAST(sum(count(*)) OVER (PARTITION BY sku) - count(*) AS BIGINT) AS other_products
FROM live
WHERE sku IS NOT NULL
GROUP BY supplier, sku
QUALIFY listings > 1
