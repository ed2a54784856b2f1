WITH quotes AS (
    SELECT *,
           CAST(payload ->> 'price' AS DECIMAL(38, 9)) AS price,
           payload ->> 'currency' AS currency,
           payload ->> 'unit' AS unit
    FROM stored_snapshots
)
SELECT snapshot_id,
       lag(snapshot_id) OVER versions AS previous_snapshot_id,
       supplier,
       external_id,
       created_at AS changed_at,
       currency,
       lag(price) OVER versions AS old_price,
       price AS new_price,
       CAST(price - old_price AS DOUBLE) / nullif(CAST(old_price AS DOUBLE), 0) AS change_ratio
FROM quotes
WHERE price IS NOT NULL
WINDOW versions AS (PARTITION BY supplier, external_id ORDER BY snapshot_id)
QUALIFY old_price <> price
    AND lag(currency) OVER versions = currency
    AND lag(unit) OVER versions = unit
