WITH pages AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS host_pages
    FROM (SELECT DISTINCT source, coalesce(text, '') AS page FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT source, page, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(page, chr(10)) AS parts FROM pages)
    )
), sightings AS (
    SELECT *, count(*) OVER (PARTITION BY source, content) AS n_pages,
           (n_pages - 2) / host_pages > 0.01 AS shared, string_split(content, ' ') AS words
    FROM (SELECT DISTINCT source, page, host_pages, content FROM lines WHERE content <> '')
), edits AS (
    SELECT *, bool_or(shared) OVER (PARTITION BY source, words[:3])
              OR bool_or(shared) OVER (PARTITION BY source, words[-3:]) AS borrowed
    FROM sightings
), votes AS (
    SELECT *, greatest(
        least(1000000, 10000000 * sum(if(borrowed, 0, strlen(content))) OVER whole_page
                       // sum(strlen(content)) OVER whole_page),
        1000000 // min(if(shared, n_pages, NULL)) OVER whole_page
    ) AS vote
    FROM edits
    WINDOW whole_page AS (PARTITION BY source, page)
), boilerplate AS (
    SELECT source AS host, content AS common
    FROM votes
    WHERE shared
    GROUP BY source, content, host_pages
    HAVING (sum(vote) / 1000000 - 2) / host_pages > 0.01
), stripped AS (
    SELECT source, page, count(*) AS n_lines, count(common) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common IS NULL), '') AS kept
    FROM lines
    LEFT JOIN boilerplate ON host IS NOT DISTINCT FROM source AND common = content
    GROUP BY source, page
)
SELECT d.doc_id, d.source, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       kept AS text
FROM documents d
LEFT JOIN stripped s ON s.source IS NOT DISTINCT FROM d.source AND s.page = d.text
