WITH compared AS (
    SELECT *, lag(payload) OVER (PARTITION BY supplier, external_id ORDER BY snapshot_id) AS earlier
    FROM stored_snapshots
), fields AS (
    SELECT *, unnest(json_keys(payload)) AS field_name FROM compared WHERE earlier IS NOT NULL
)
SELECT snapshot_id,
       field_name,
       supplier,
       external_id,
       batch_id,
       earlier ->> field_name AS old_value,
       payload ->> field_name AS new_value,
       bool_and(field_name = 'source_updated_at') OVER (PARTITION BY snapshot_id) AS timestamp_only
FROM fields
WHERE old_value IS DISTINCT FROM new_value
