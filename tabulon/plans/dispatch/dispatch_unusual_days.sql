WITH daily AS (
    SELECT region, trip_date, sum(trips)::BIGINT AS trips
    FROM dispatch
    WHERE region IS NOT NULL AND trip_date IS NOT NULL AND trips IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, median(trips) OVER (PARTITION BY region, isodow(trip_date)) AS usual_trips FROM daily
)
SELECT *, if(trips > usual_trips, 'surge', 'slump') AS kind
FROM compared
WHERE usual_trips > 0 AND trips NOT BETWEEN usual_trips / 2 AND usual_trips * 2
