WITH turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) - 1 AS place,
           '<|im_start|>' || role || chr(10) AS header, text || '<|im_end|>' || chr(10) AS body
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
          FROM conversations WHERE conv_id IS NOT NULL)
), prefixes AS (
    SELECT conv_id, place = max(place) OVER (PARTITION BY conv_id) AS is_whole,
           md5(string_agg(md5(role) || md5(text), '') OVER (PARTITION BY conv_id ORDER BY place)) AS said
    FROM turns
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM prefixes GROUP BY said HAVING bool_and(is_whole)
), placed AS (
    SELECT *, (place // 1024)::INT AS part,
           sum(length(header || body)) OVER (PARTITION BY conv_id, place // 1024 ORDER BY place) AS ends_at
    FROM turns JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, n_copies, string_agg(header || body, '' ORDER BY place) AS text,
       coalesce(list({'begin': (ends_at - length(body))::INT, 'end': ends_at::INT} ORDER BY place)
                    FILTER (role = 'assistant'), []) AS trained_spans
FROM placed
GROUP BY conv_id, part, n_copies
