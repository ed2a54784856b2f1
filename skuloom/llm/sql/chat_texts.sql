WITH turns AS (
    SELECT DISTINCT conv_id, turn,
           regexp_replace(coalesce(role, 'unknown'), mark, defused, 'g') AS speaker,
           regexp_replace(coalesce(text, ''), mark, defused, 'g') || '<|im_end|>' || chr(10) AS body
    FROM (SELECT *, '<([|]im_(start|end)[|]>)' AS mark, '<' || chr(8203) || '\1' AS defused
          FROM conversations)
), placed AS (
    SELECT *, sum(length(rendered)) OVER (PARTITION BY conv_id ORDER BY turn)::BIGINT AS reach
    FROM (SELECT *, '<|im_start|>' || speaker || chr(10) || body AS rendered FROM turns)
), chats AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(rendered, '' ORDER BY turn) AS text,
           coalesce(list({'start': reach - length(body), 'end': reach} ORDER BY turn)
                        FILTER (speaker = 'assistant'), []) AS loss_spans
    FROM placed
    GROUP BY conv_id
), beginnings AS (
    SELECT left(text, reach) AS text FROM placed JOIN chats USING (conv_id) WHERE reach < length(text)
)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, n_turns, count(*) AS n_copies, text, loss_spans
FROM chats ANTI JOIN beginnings USING (text)
GROUP BY n_turns, text, loss_spans
