WITH fields AS (
    SELECT string_split(line, ',') AS f,
           [try_cast(part AS INT) FOR part IN string_split(regexp_extract(f[2], '^ *(\d+/\d+/\d+)', 1), '/')] AS mdy
    FROM dispatch_lines
),
dated AS (
    SELECT *, try((make_date(mdy[3], 1, 1) + to_months(mdy[1] - 1) + to_days(mdy[2] - 1))::DATE) AS rolled,
           if(year(rolled) BETWEEN 1 AND 9999, rolled, NULL) AS trip_date
    FROM fields
)
SELECT f[2] AS date_text, count(*) AS n_lines,
       CASE WHEN trip_date IS NULL THEN 'unreadable'
            WHEN regexp_full_match(f[2], '\d+/\d+/\d+') AND mdy = [month(rolled), day(rolled), year(rolled)]
            THEN 'strict'
            ELSE 'tolerant' END AS verdict,
       trip_date::VARCHAR AS iso_date,
       coalesce(['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)], '') AS weekday
FROM dated
WHERE len(f) >= 2
GROUP BY ALL
