WITH means AS (
    SELECT category, video_id, avg(rating) AS mean_rating, max(view_count) AS view_count
    FROM videos
    WHERE category IS NOT NULL AND isfinite(rating)
    GROUP BY ALL
)
SELECT category,
       (row_number() OVER (
           PARTITION BY category ORDER BY round(mean_rating, 9) DESC, view_count DESC NULLS LAST, video_id
       ))::INT AS place,
       video_id, mean_rating, view_count
FROM means
QUALIFY place <= 10
