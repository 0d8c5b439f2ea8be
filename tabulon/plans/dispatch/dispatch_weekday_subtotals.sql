WITH counted AS (
    SELECT region, ['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)] AS weekday, trips, vehicles
    FROM dispatch
    WHERE region IS NOT NULL AND trip_date IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
),
grains AS (
    SELECT 'both' AS grain, region, weekday, trips, vehicles FROM counted
    UNION ALL SELECT 'region', region, NULL, trips, vehicles FROM counted
    UNION ALL SELECT 'weekday', NULL, weekday, trips, vehicles FROM counted
    UNION ALL SELECT 'total', NULL, NULL, trips, vehicles FROM counted
)
SELECT grain, region, weekday, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles,
       sum(trips) / nullif(sum(vehicles), 0) AS trips_per_vehicle
FROM grains
GROUP BY ALL
