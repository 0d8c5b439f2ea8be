WITH daily AS (
    SELECT region, trip_date, sum(trips)::BIGINT AS trips
    FROM dispatch
    WHERE region IS NOT NULL AND trip_date IS NOT NULL AND trips IS NOT NULL
    GROUP BY ALL
)
SELECT a.region, a.trip_date, a.trips, sum(b.trips)::BIGINT AS trips_7d, count(*) AS days_7d,
       c.trips AS trips_week_before
FROM daily a
JOIN daily b ON b.region = a.region AND b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date
LEFT JOIN daily c ON c.region = a.region AND c.trip_date = a.trip_date - 7
GROUP BY ALL
