WITH tokens AS (
    SELECT [piece FOR piece IN string_split(line, ',') IF piece <> ''] AS t,
           [try_cast(part AS INT) FOR part IN string_split(t[2], '/')] AS mdy
    FROM dispatch_lines
),
typed AS (
    SELECT t[1] AS region,
           try(make_date(400 + mdy[3] % 400, mdy[1], mdy[2])) AS trip_date,
           if(regexp_full_match(t[3], ' *[+-]?\d+ *'), try_cast(t[3] AS BIGINT), NULL) AS vehicles,
           if(regexp_full_match(t[4], ' *[+-]?\d+ *'), try_cast(t[4] AS BIGINT), NULL) AS trips
    FROM tokens
    WHERE regexp_full_match(t[2], '\d+/\d+/\d+') AND mdy[3] <= 999999999
)
SELECT region, ['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)] AS weekday,
       sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles,
       sum(trips * added)::BIGINT AS added_trips, sum(vehicles * added)::BIGINT AS added_vehicles
FROM (SELECT *, 1 AS added FROM typed UNION ALL BY NAME SELECT *, 0 AS added FROM dispatch)
WHERE region IS NOT NULL AND trip_date IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
GROUP BY ALL
