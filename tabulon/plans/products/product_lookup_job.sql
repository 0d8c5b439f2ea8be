WITH tokens AS (
    SELECT contains(file_name, 'relation_a') AS is_product,
           [piece FOR piece IN string_split(line, '|') IF piece <> ''] AS t
    FROM product_lines
),
products AS (
    SELECT t[1] AS product_id, t[2] AS price, t[3] AS code FROM tokens WHERE is_product AND len(t) >= 3
),
codes AS (
    SELECT t[1] AS code, t[2] AS description FROM tokens WHERE NOT is_product AND len(t) >= 2
),
described AS (
    SELECT *, coalesce((SELECT max(description) FROM codes WHERE codes.code = products.code), '') AS description
    FROM products
)
SELECT *, product_id || chr(9) || price || ' ' || description AS out_line
FROM described
