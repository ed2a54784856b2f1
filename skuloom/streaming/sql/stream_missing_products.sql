WITH commits AS (
    SELECT batch_id,
           supplier,
           created_at AS started_at,
           row_number() OVER (PARTITION BY supplier ORDER BY created_at, batch_id) AS turn
    FROM crawl_batches
    WHERE status = 'committed'
), sightings AS (
    SELECT DISTINCT supplier, external_id, turn, batch_id
    FROM stored_snapshots
    JOIN commits USING (batch_id, supplier)
), followed AS (
    SELECT supplier,
           external_id,
           turn + 1 AS turn,
           lead(batch_id) OVER (PARTITION BY supplier, external_id ORDER BY turn) AS seen_next
    FROM sightings
)
SELECT supplier,
       external_id,
       batch_id AS missing_batch_id,
       started_at AS missing_since,
       seen_next AS restored_batch_id
FROM followed
JOIN commits USING (supplier, turn)
WHERE seen_next IS DISTINCT FROM batch_id
