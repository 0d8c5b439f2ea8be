WITH fields AS (
    SELECT string_split(line, ',') AS f,
           [try_cast(part AS INT) FOR part IN string_split(regexp_extract(f[2], '^ *(\d+/\d+/\d+)', 1), '/')] AS mdy
    FROM dispatch_lines
),
dated AS (
    SELECT *, try((make_date(mdy[3], 1, 1) + to_months(mdy[1] - 1) + to_days(mdy[2] - 1))::DATE) AS rolled,
           if(year(rolled) BETWEEN 1 AND 9999, rolled, NULL) AS trip_date
    FROM fields
),
typed AS (
    SELECT f[1] AS region,
           coalesce(['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)], '') AS weekday,
           if(regexp_full_match(f[3], ' *[+-]?\d+ *'), try_cast(f[3] AS BIGINT), NULL) AS vehicles,
           if(regexp_full_match(f[4], ' *[+-]?\d+ *'), try_cast(f[4] AS BIGINT), NULL) AS trips
    FROM dated
),
totals AS (
    SELECT region, weekday, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
    FROM typed
    WHERE vehicles IS NOT NULL AND trips IS NOT NULL
    GROUP BY ALL
)
SELECT *, '(' || concat_ws(',', region, weekday, trips, vehicles) || ')' AS out_line
FROM totals
