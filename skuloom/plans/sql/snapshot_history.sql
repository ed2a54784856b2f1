SELECT snapshot_id,
       supplier,
       external_id,
       CAST(row_number() OVER versions AS INT) AS version_no,
       lead(snapshot_id) OVER versions IS NULL AS is_latest,
       batch_id,
       created_at,
       payload ->> 'sku' AS sku,
       payload ->> 'manufacturer_sku' AS manufacturer_sku,
       payload ->> 'name' AS name,
       payload ->> 'brand' AS brand,
       CAST(payload ->> 'price' AS DECIMAL(38, 9)) AS price,
       payload ->> 'currency' AS currency,
       CAST(payload ->> 'stock' AS DECIMAL(38, 9)) AS stock,
       payload ->> 'unit' AS unit,
       payload ->> 'url' AS url,
       payload ->> 'source_updated_at' AS source_updated_at
FROM stored_snapshots
WINDOW versions AS (PARTITION BY supplier, external_id ORDER BY snapshot_id)
