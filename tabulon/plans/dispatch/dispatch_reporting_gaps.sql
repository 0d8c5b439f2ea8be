WITH reported AS (
    SELECT DISTINCT region, trip_date FROM dispatch WHERE region IS NOT NULL AND trip_date IS NOT NULL
)
SELECT a.region, a.trip_date + 1 AS gap_start, b.trip_date - 1 AS gap_end,
       (b.trip_date - a.trip_date - 1)::INT AS n_days
FROM reported a ASOF JOIN reported b ON a.region = b.region AND a.trip_date < b.trip_date
WHERE n_days > 0
