WITH live AS (
    SELECT supplier,
           external_id,
           nullif(payload ->> 'sku', '') AS sku,
           nullif(payload ->> 'brand', '') AS brand
    FROM stored_products
    WHERE NOT missing
)
SELECT a.brand AS brand_a,
       b.brand AS brand_b,
       count(*) AS product_pairs,
       count(DISTINCT sku) AS shared_skus,
       min(sku) AS first_sku
FROM live a
JOIN live b USING (sku)
WHERE a.brand < b.brand AND a.supplier <> b.supplier
GROUP BY a.brand, b.brand
