WITH levels AS (
    SELECT *, CAST(payload ->> 'stock' AS DOUBLE) > 0 AS available FROM stored_snapshots
), spells AS (
    SELECT *,
           count(*) FILTER (available) OVER (
               PARTITION BY supplier, external_id ORDER BY snapshot_id DESC
           ) AS spell
    FROM levels
)
SELECT min(snapshot_id) AS first_snapshot_id,
       supplier,
       external_id,
       arg_min(created_at, snapshot_id) AS started_at,
       max(created_at) FILTER (available) AS ended_at,
       count(*) FILTER (NOT available) AS snapshots,
       max(CAST(payload ->> 'stock' AS DECIMAL(38, 9))) FILTER (available) AS restocked_to
FROM spells
GROUP BY supplier, external_id, spell
HAVING snapshots > 0
