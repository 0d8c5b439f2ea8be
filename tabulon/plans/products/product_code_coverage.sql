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
)
SELECT code, count(product_id) AS n_products, count(DISTINCT description) AS n_descriptions,
       CASE WHEN n_descriptions = 0 THEN 'undescribed'
            WHEN n_products = 0 THEN 'unused'
            WHEN n_descriptions > 1 THEN 'conflicting'
            ELSE 'ok' END AS verdict
FROM (FROM products UNION ALL BY NAME FROM codes)
GROUP BY code
