WITH cut AS (
    SELECT true AS is_strict, [piece FOR piece IN string_split(line, ',') IF piece <> ''] AS f FROM dispatch_lines
    UNION ALL
    SELECT false, string_split(line, ',') FROM dispatch_lines
),
typed AS (
    SELECT is_strict, f[1] AS region, regexp_full_match(f[2], '\d+/\d+/\d+') AS only_a_date,
           [try_cast(part AS INT) FOR part IN string_split(regexp_extract(f[2], '^ *(\d+/\d+/\d+)', 1), '/')] AS mdy,
           if(regexp_full_match(f[3], ' *[+-]?\d+ *'), try_cast(f[3] AS BIGINT), NULL) AS vehicles,
           if(regexp_full_match(f[4], ' *[+-]?\d+ *'), try_cast(f[4] AS BIGINT), NULL) AS trips
    FROM cut
),
dated AS (
    SELECT *, try((make_date(mdy[3], 1, 1) + to_months(mdy[1] - 1) + to_days(mdy[2] - 1))::DATE) AS rolled,
           CASE WHEN NOT is_strict THEN if(year(rolled) BETWEEN 1 AND 9999, rolled, NULL)
                WHEN only_a_date AND mdy[3] <= 999999999 THEN try(make_date(400 + mdy[3] % 400, mdy[1], mdy[2]))
           END AS trip_date
    FROM typed
)
SELECT region, coalesce(['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)], '') AS weekday,
       (sum(trips) FILTER (is_strict))::BIGINT AS strict_trips,
       (sum(vehicles) FILTER (is_strict))::BIGINT AS strict_vehicles,
       (sum(trips) FILTER (NOT is_strict))::BIGINT AS tolerant_trips,
       (sum(vehicles) FILTER (NOT is_strict))::BIGINT AS tolerant_vehicles
FROM dated
WHERE vehicles IS NOT NULL AND trips IS NOT NULL AND (trip_date IS NOT NULL OR NOT is_strict)
GROUP BY ALL
HAVING strict_trips IS DISTINCT FROM tolerant_trips OR strict_vehicles IS DISTINCT FROM tolerant_vehicles
