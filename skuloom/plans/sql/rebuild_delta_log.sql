WITH commits AS (
    SELECT batch_id,
           supplier,
           created_at AS started_at,
           row_number() OVER (PARTITION BY supplier ORDER BY created_at, batch_id) AS turn
    FROM crawl_batches
    WHERE status = 'committed'
), applied AS (
    SELECT * FROM stored_snapshots JOIN commits USING (batch_id, supplier)
), deltas AS (
    SELECT started_at, batch_id, supplier, external_id, snapshot_id,
           CASE WHEN lag(turn) OVER versions IS NULL THEN 'created'
                WHEN lag(turn) OVER versions < turn - 1 THEN 'restored'
                WHEN lag(payload) OVER versions = payload THEN 'unchanged'
                ELSE 'updated' END AS kind
    FROM applied
    WINDOW versions AS (PARTITION BY supplier, external_id ORDER BY turn, snapshot_id)
    UNION ALL
    SELECT started_at, batch_id, supplier, external_id, NULL, 'missing'
    FROM (SELECT supplier, external_id, turn + 1 AS turn FROM applied
          EXCEPT
          SELECT supplier, external_id, turn FROM applied)
    JOIN commits USING (supplier, turn)
)
SELECT row_number() OVER (
           ORDER BY started_at DESC, batch_id DESC, snapshot_id DESC NULLS FIRST, external_id DESC
       ) AS row_no,
       batch_id, supplier, external_id, kind, snapshot_id
FROM deltas
