WITH responses AS (
    SELECT 'feed' AS origin, response_id, status_code, headers, body FROM feed_responses
    UNION
    SELECT 'catalog', response_id, status_code, headers, body FROM catalog_responses
)
SELECT origin,
       response_id,
       status_code,
       sha256(body) AS response_sha256,
       strlen(body) AS response_bytes,
       list_aggregate([h.header_value FOR h IN headers IF lower(h.header_name) = 'etag'],
                      'string_agg', ', ') AS etag,
       list_aggregate([h.header_value FOR h IN headers IF lower(h.header_name) = 'last-modified'],
                      'string_agg', ', ') AS last_modified,
       list_aggregate([h.header_value FOR h IN headers IF lower(h.header_name) = 'content-type'],
                      'string_agg', ', ') AS content_type
FROM responses
