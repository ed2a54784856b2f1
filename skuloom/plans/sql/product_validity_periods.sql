WITH commits AS (
    SELECT batch_id,
           supplier,
           created_at AS started_at,
           row_number() OVER (PARTITION BY supplier ORDER BY created_at, batch_id) AS turn
    FROM crawl_batches
    WHERE status = 'committed'
), versions AS (
    SELECT *
    FROM stored_snapshots
    JOIN commits USING (batch_id, supplier)
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY batch_id, external_id)
), islands AS (
    SELECT *,
           turn - row_number() OVER (PARTITION BY supplier, external_id, payload ORDER BY turn)
               AS island
    FROM versions
), periods AS (
    SELECT supplier, external_id, payload,
           arg_min(snapshot_id, turn) AS snapshot_id,
           min(started_at) AS valid_from,
           count(*) AS batches,
           max(turn) + 1 AS turn
    FROM islands
    GROUP BY supplier, external_id, payload, island
)
SELECT p.snapshot_id,
       supplier,
       external_id,
       p.valid_from,
       c.started_at AS valid_to,
       CASE WHEN v.snapshot_id IS NOT NULL THEN 'updated'
            WHEN c.batch_id IS NOT NULL THEN 'missing' END AS end_reason,
       p.batches,
       p.payload
FROM periods p
LEFT JOIN commits c USING (supplier, turn)
LEFT JOIN versions v USING (supplier, external_id, turn)
