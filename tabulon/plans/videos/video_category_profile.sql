WITH latest AS (
    FROM videos
    WHERE category IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY age_days DESC NULLS LAST, view_count DESC NULLS LAST, rating DESC, category DESC
    ) = 1
)
SELECT category, count(*) AS n_videos, avg(rating) AS mean_rating,
       count(*) FILTER (rating > 0) AS n_rated, avg(rating) FILTER (rating > 0) AS rated_mean,
       sum(rating * view_count) FILTER (rating > 0 AND view_count > 0)
           / sum(view_count) FILTER (rating > 0 AND view_count > 0) AS weighted_mean
FROM latest
GROUP BY category
