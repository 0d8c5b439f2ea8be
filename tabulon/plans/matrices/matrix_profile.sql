WITH cells AS (
    SELECT matrix_name, i, j, count(*) AS n_entries, count(*) - count(v) AS n_null, sum(v) AS v
    FROM matrix_cells
    GROUP BY ALL
),
placed AS (
    SELECT *, count(nullif(v, 0)) OVER (PARTITION BY matrix_name, i) AS in_row,
           count(nullif(v, 0)) OVER (PARTITION BY matrix_name, j) AS in_column
    FROM cells
)
SELECT matrix_name, sum(n_entries)::BIGINT AS n_entries, sum(n_null)::BIGINT AS n_null,
       count(v) AS n_cells, count(*) FILTER (v <> 0) AS n_nonzero,
       count(DISTINCT i) FILTER (v <> 0) AS n_rows, count(DISTINCT j) FILTER (v <> 0) AS n_cols,
       max(in_row) AS fullest_row, max(in_column) AS fullest_col, sqrt(coalesce(sum(v * v), 0)) AS frobenius
FROM placed
GROUP BY matrix_name
