SELECT region, coalesce(['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][isodow(trip_date)], '') AS weekday,
       count(*) AS n_reports, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM dispatch
WHERE region IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL
GROUP BY ALL
