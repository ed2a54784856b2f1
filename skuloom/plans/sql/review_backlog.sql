WITH reviews AS (
    SELECT *,
           split_part(source_key, ':', 1) AS supplier,
           substr(source_key, nullif(instr(source_key, ':'), 0) + 1) AS external_id
    FROM stored_reviews
), judged AS (
    SELECT supplier, review_id, source_key,
           decision = 'pending' AS waits,
           bool_or(decision = 'resolved') OVER (PARTITION BY source_key) AS answered,
           coalesce(missing, true) AS stale
    FROM reviews
    LEFT JOIN stored_products USING (supplier, external_id)
)
SELECT supplier,
       count(*) FILTER (waits) AS pending,
       count(*) FILTER (NOT waits) AS resolved,
       count(DISTINCT source_key) FILTER (waits) AS pending_keys,
       count(*) FILTER (waits AND answered) AS pending_answered,
       count(*) FILTER (waits AND stale) AS pending_stale,
       min(review_id) FILTER (waits) AS oldest_pending_id
FROM judged
GROUP BY supplier
