SELECT processing_time::DATE AS landed_date, count(*) AS total_rows,
       count(*) FILTER (coalesce(video_id, title, channel, published_at, ingested_at) IS NULL
                        AND coalesce(viewcount, likecount) IS NULL) AS unreadable,
       count(*) FILTER (coalesce(video_id, '') = '') AS no_video_id,
       count(*) FILTER (coalesce(title, '') = '' OR coalesce(channel, '') = '') AS no_text,
       count(*) FILTER (coalesce(viewcount, -1) < 0 OR coalesce(likecount, -1) < 0) AS bad_counter,
       count(*) FILTER (likecount > viewcount) AS likes_over_views,
       count(*) FILTER (observed_at IS NULL) AS bad_ingested_at,
       count(*) FILTER (published IS NULL) AS bad_published_at,
       count(*) - count(DISTINCT (video_id, title, channel, published_at, viewcount, likecount, ingested_at)) AS repeats
FROM {{timed_bronze}}
GROUP BY ALL
