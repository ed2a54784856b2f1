SELECT snapshot_id,
       supplier,
       external_id,
       CASE lag(payload) OVER versions = payload
            WHEN true THEN 'unchanged'
            WHEN false THEN 'updated'
            ELSE 'created' END AS kind,
       lag(snapshot_id) OVER versions AS previous_snapshot_id
FROM stored_snapshots
WINDOW versions AS (PARTITION BY supplier, external_id ORDER BY snapshot_id)
