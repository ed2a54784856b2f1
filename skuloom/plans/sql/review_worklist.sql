WITH reviews AS (
    SELECT *,
           split_part(source_key, ':', 1) AS supplier,
           substr(source_key, nullif(instr(source_key, ':'), 0) + 1) AS external_id
    FROM stored_reviews
), ids AS (
    SELECT DISTINCT *, unnest(from_json(candidates, '["VARCHAR"]')) AS candidate_id
    FROM reviews
    WHERE decision = 'pending'
)
SELECT review_id,
       candidate_id,
       coalesce(c.supplier, '') AS candidate_supplier,
       source_key,
       p.payload ->> 'name' AS name,
       p.payload ->> 'brand' AS brand,
       c.payload ->> 'name' AS candidate_name,
       c.payload ->> 'brand' AS candidate_brand,
       c.missing AS candidate_missing,
       count(c.supplier) OVER (PARTITION BY review_id, candidate_id) AS suppliers_with_id
FROM ids
LEFT JOIN stored_products p USING (supplier, external_id)
LEFT JOIN stored_products c ON c.external_id = candidate_id AND c.supplier <> ids.supplier
