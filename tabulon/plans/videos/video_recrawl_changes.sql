WITH crawls AS (
    FROM videos
    WHERE age_days IS NOT NULL AND view_count IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY video_id, age_days ORDER BY view_count DESC, rating DESC) = 1
)
SELECT video_id, max(age_days)::BIGINT - min(age_days) AS n_days,
       (arg_max(view_count, age_days) - arg_min(view_count, age_days)) / n_days AS views_per_day,
       arg_max(rating, age_days) - arg_min(rating, age_days) AS rating_change
FROM crawls
GROUP BY video_id
HAVING count(*) > 1
