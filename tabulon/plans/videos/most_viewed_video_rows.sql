SELECT (row_number() OVER (
           ORDER BY view_count DESC, video_id, uploader NULLS FIRST, age_days NULLS FIRST, category NULLS FIRST,
                    length_s NULLS FIRST, rating NULLS FIRST
       ))::INT AS place, *
FROM videos
WHERE view_count IS NOT NULL
QUALIFY place <= 100
