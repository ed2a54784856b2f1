WITH winners AS (
    SELECT review_id, a.action_id, a.resolution
    FROM review_actions a
    JOIN stored_reviews USING (review_id)
    WHERE action_kind = 'resolve' AND a.resolution IS NOT NULL AND decision = 'pending'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY submitted_at, action_id) = 1
)
SELECT DISTINCT
       a.action_id,
       review_id,
       CASE WHEN review_id IS NULL OR a.resolution IS NULL THEN 'invalid'
            WHEN r.decision IS NULL THEN 'not_found'
            WHEN w.action_id = a.action_id THEN 'applied'
            ELSE 'already_resolved' END AS outcome,
       coalesce(w.resolution, r.resolution) AS final_resolution
FROM review_actions a
LEFT JOIN stored_reviews r USING (review_id)
LEFT JOIN winners w USING (review_id)
WHERE action_kind = 'resolve'
