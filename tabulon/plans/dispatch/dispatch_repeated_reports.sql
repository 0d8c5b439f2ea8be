WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY region, trip_date, vehicles, trips) AS nth
    FROM dispatch
    WHERE region IS NOT NULL AND trip_date IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
)
SELECT region, ['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)] AS weekday,
       count(*) AS n_reports, count(*) FILTER (nth > 1) AS n_repeats,
       sum(trips)::BIGINT AS trips, (sum(trips) FILTER (nth > 1))::BIGINT AS repeated_trips
FROM numbered
GROUP BY ALL
HAVING n_repeats > 0
