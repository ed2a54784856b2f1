SELECT review_id, source_key, decision, candidates, resolution, NULL AS action_id
FROM stored_reviews
UNION ALL
SELECT (SELECT coalesce(max(review_id), 0) FROM stored_reviews)
           + row_number() OVER (ORDER BY submitted_at, action_id),
       source_key, 'pending', candidates, NULL, action_id
FROM (SELECT DISTINCT * FROM review_actions)
WHERE action_kind = 'add' AND source_key IS NOT NULL AND candidates IS NOT NULL
