WITH versions AS (
    SELECT line_id, line, NULL::DATE AS received_on, NULL::BIGINT AS correction_id FROM dispatch_lines
    UNION ALL
    SELECT line_id, line, received_on, correction_id FROM dispatch_corrections SEMI JOIN dispatch_lines USING (line_id)
),
tokens AS (
    SELECT *, [piece FOR piece IN string_split(line, ',') IF piece <> ''] AS t,
           [try_cast(part AS INT) FOR part IN string_split(t[2], '/')] AS mdy
    FROM versions
),
typed AS (
    SELECT line_id, received_on, correction_id, t[1] AS region,
           try(make_date(400 + mdy[3] % 400, mdy[1], mdy[2])) AS trip_date,
           if(regexp_full_match(t[3], ' *[+-]?\d+ *'), try_cast(t[3] AS BIGINT), NULL) AS vehicles,
           if(regexp_full_match(t[4], ' *[+-]?\d+ *'), try_cast(t[4] AS BIGINT), NULL) AS trips
    FROM tokens
    WHERE regexp_full_match(t[2], '\d+/\d+/\d+') AND mdy[3] <= 999999999
),
counted AS (
    FROM typed
    WHERE trip_date IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_on NULLS FIRST, correction_id) = 1
)
SELECT region, ['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)] AS weekday,
       sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles, count(correction_id) AS n_replayed
FROM counted
GROUP BY ALL
