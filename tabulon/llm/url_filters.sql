WITH urls AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), spam AS (
    SELECT a.mark || word || b.mark AS piece, row_number() OVER (ORDER BY w.n, a.n, b.n) AS precedence
    FROM unnest(['casino', 'bets', 'betting', 'poker', 'pills', 'viagra', 'payday', 'porn', 'xxx'])
             WITH ORDINALITY w(word, n),
         unnest(['.', '-']) WITH ORDINALITY a(mark, n), unnest(['.', '-']) WITH ORDINALITY b(mark, n)
), fits AS (
    SELECT n, -length(site || prefix) AS precedence, site || prefix AS rule, verdict,
           '*.' || site || prefix || '**' AS pattern
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT n, precedence, NULL, 'block', '*' || piece || '**' FROM urls JOIN spam ON contains('.' || host, piece)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM urls LEFT JOIN fits USING (n)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY precedence) = 1
