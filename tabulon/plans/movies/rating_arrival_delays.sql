WITH delays AS (
    SELECT date_trunc('month', received_on)::DATE AS received_month, (received_on - rated_at::DATE)::INT AS days_late,
           cume_dist() OVER (PARTITION BY received_month ORDER BY days_late) AS share_within
    FROM ratings
    WHERE rated_at IS NOT NULL AND isfinite(rating)
)
SELECT received_month, days_late, count(*) AS n_ratings, share_within
FROM delays
GROUP BY ALL
