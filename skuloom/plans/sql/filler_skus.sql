WITH live AS (
    SELECT supplier,
           external_id,
           nullif(payload ->> 'sku', '') AS sku,
           nullif(payload ->> 'brand', '') AS brand
    FROM stored_products
    WHERE NOT missing
)
SELECT sku,
       count(*) AS listings,
       count(DISTINCT supplier) AS suppliers,
       count(DISTINCT brand) AS brands,
       count(*) - count(brand) AS brandless_listings
FROM live
WHERE sku IS NOT NULL
GROUP BY sku
HAVING brands >= 3
