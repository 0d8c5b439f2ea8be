WITH lines AS (
    SELECT 'film_lines' AS source_table, * FROM film_lines
    UNION ALL SELECT 'dispatch_lines', * FROM dispatch_lines
    UNION ALL SELECT 'video_lines', * FROM video_lines
    UNION ALL SELECT 'employee_lines', * FROM employee_lines
    UNION ALL SELECT 'product_lines', * FROM product_lines
    UNION ALL SELECT 'matrix_lines', * FROM matrix_lines
)
SELECT source_table, file_name, count(*) AS n_lines, count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS n_blank,
       sum(strlen(line))::BIGINT AS n_bytes, max(length(line))::INT AS longest_line
FROM lines
GROUP BY ALL
