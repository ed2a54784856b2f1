WITH live AS (
    SELECT supplier,
           external_id,
           nullif(payload ->> 'sku', '') AS sku
    FROM stored_products
    WHERE NOT missing
), ranges AS (
    SELECT supplier, sku, count(*) OVER (PARTITION BY supplier) AS skus
    FROM (SELECT DISTINCT supplier, sku FROM live WHERE sku IS NOT NULL)
)
SELECT a.supplier AS supplier_a,
       b.supplier AS supplier_b,
       a.skus AS skus_a,
       b.skus AS skus_b,
       count(*) AS shared_skus,
       count(*) / (a.skus + b.skus - count(*)) AS jaccard
FROM ranges a
JOIN ranges b USING (sku)
WHERE a.supplier < b.supplier
GROUP BY a.supplier, b.supplier, a.skus, b.skus
