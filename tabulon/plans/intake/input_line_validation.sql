WITH lines AS (
    SELECT 'film_lines' AS source_table, * FROM film_lines
    UNION ALL SELECT 'dispatch_lines', * FROM dispatch_lines
    UNION ALL SELECT 'video_lines', * FROM video_lines
    UNION ALL SELECT 'employee_lines', * FROM employee_lines
    UNION ALL SELECT 'product_lines', * FROM product_lines
    UNION ALL SELECT 'matrix_lines', * FROM matrix_lines
),
pieces AS (
    SELECT *,
           CASE source_table
               WHEN 'film_lines' THEN string_split(line, '::')
               WHEN 'dispatch_lines' THEN regexp_extract_all(line, '[^,]+')
               WHEN 'matrix_lines' THEN regexp_extract_all(line, '\S+')
               ELSE regexp_extract_all(line, '[^|]+') END AS t
    FROM lines
),
numbers AS (
    SELECT *,
           [regexp_full_match(p, '[ \t]*[+-]?\d+[ \t]*') AND try_cast(p AS BIGINT) IS NOT NULL FOR p IN t] AS whole,
           [regexp_full_match(p, '[ \t]*[+-]?[\d.]+([eE][+-]?\d+)?[ \t]*')
            AND isfinite(try_cast(p AS DOUBLE)) IS TRUE FOR p IN t] AS finite
    FROM pieces
),
checked AS (
    SELECT *,
           CASE source_table
               WHEN 'video_lines' THEN len(t) = 7
               WHEN 'dispatch_lines' THEN len(t) >= 4
               WHEN 'employee_lines' THEN len(t) >= 4
               WHEN 'product_lines' THEN len(t) >= if(contains(file_name, 'relation_a'), 3, 2)
               ELSE len(t) >= 3 END AS shaped,
           CASE source_table
               WHEN 'film_lines' THEN contains(file_name, 'movies.dat') OR finite[3]
               WHEN 'dispatch_lines' THEN whole[3] AND whole[4]
               WHEN 'video_lines' THEN finite[7]
               WHEN 'employee_lines' THEN whole[3]
               WHEN 'matrix_lines' THEN whole[1] AND whole[2] AND whole[3]
               ELSE true END AS numbered
    FROM numbers
)
SELECT source_table, file_name,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN NOT shaped THEN 'shape'
            WHEN NOT numbered THEN 'number'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM checked
GROUP BY ALL
