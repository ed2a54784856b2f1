WITH winners AS (
    SELECT review_id, a.action_id, a.resolution
    FROM review_actions a
    JOIN stored_reviews USING (review_id)
    WHERE action_kind = 'resolve' AND a.resolution IS NOT NULL AND decision = 'pending'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY submitted_at, action_id) = 1
)
SELECT review_id,
       source_key,
       if(w.action_id IS NULL, decision, 'resolved') AS decision,
       coalesce(w.resolution, r.resolution) AS resolution,
       w.action_id
FROM stored_reviews r
LEFT JOIN winners w USING (review_id)
