WITH last_commits AS (
    SELECT batch_id, supplier, true AS is_current
    FROM crawl_batches
    WHERE status = 'committed'
    QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY created_at DESC, batch_id DESC) = 1
), implied AS (
    SELECT supplier,
           external_id,
           max(snapshot_id) AS last_snapshot_id,
           arg_max(payload, snapshot_id) AS last_payload,
           count(is_current) = 0 AS gone
    FROM stored_snapshots
    LEFT JOIN last_commits USING (batch_id, supplier)
    GROUP BY supplier, external_id
), problems AS (
    SELECT supplier,
           external_id,
           unnest([
               CASE WHEN last_snapshot_id IS NULL THEN 'no_snapshot'
                    WHEN payload IS NULL THEN 'no_product'
                    WHEN payload <> last_payload THEN 'payload_differs' END,
               CASE WHEN missing <> gone THEN 'flag_differs' END
           ]) AS problem,
           last_snapshot_id
    FROM stored_products
    FULL JOIN implied USING (supplier, external_id)
)
SELECT * FROM problems WHERE problem IS NOT NULL
