WITH last_commits AS (
    SELECT batch_id, supplier
    FROM crawl_batches
    WHERE status = 'committed' AND created_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY created_at DESC, batch_id DESC) = 1
)
SELECT supplier,
       external_id,
       batch_id,
       snapshot_id,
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
JOIN last_commits USING (batch_id, supplier)
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY supplier, external_id)
