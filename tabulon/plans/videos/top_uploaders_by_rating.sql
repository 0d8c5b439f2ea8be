SELECT (row_number() OVER (ORDER BY round(avg(rating), 9) DESC, uploader))::INT AS place,
       uploader, count(DISTINCT video_id) AS n_videos, avg(rating) AS mean_rating
FROM videos
WHERE uploader IS NOT NULL AND isfinite(rating)
GROUP BY uploader
HAVING n_videos >= 5
QUALIFY place <= 20
