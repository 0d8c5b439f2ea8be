WITH daily AS (
    SELECT region, trip_date, sum(trips)::BIGINT AS trips
    FROM dispatch
    WHERE region IS NOT NULL AND trip_date IS NOT NULL AND trips IS NOT NULL
    GROUP BY ALL
),
weekdays AS (
    SELECT region, isodow(trip_date) AS dow, count(*) AS n_days, avg(trips) AS mean_trips FROM daily GROUP BY ALL
)
SELECT region, ['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][dow] AS weekday, n_days, mean_trips, region_mean
FROM weekdays JOIN (SELECT region, avg(trips) AS region_mean FROM daily GROUP BY region) USING (region)
QUALIFY row_number() OVER (PARTITION BY region ORDER BY mean_trips DESC, dow) = 1
