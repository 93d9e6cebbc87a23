-- Every row has the run in which it lands, if any, and the first run that can see it. It stays until a run's cutoff
-- has passed it.
WITH runs AS (
    SELECT run_time, run_time - INTERVAL 7 DAY AS cutoff
    FROM generate_series(TIMESTAMP '2024-03-16', TIMESTAMP '2024-03-18', INTERVAL 1 DAY) days(run_time)
), arrivals AS (
    SELECT *, coalesce(lands_in, TIMESTAMP '2024-03-16') AS first_run
    FROM (
        SELECT video_id, processing_time, NULL::TIMESTAMP AS lands_in FROM {{bronze_rows}}
        UNION ALL
        SELECT video_id, msg_timestamp,
               least(greatest(date_trunc('day', msg_timestamp) + INTERVAL 1 DAY, '2024-03-16'), '2024-03-18')
        FROM {{decoded_messages}})
), new_videos AS (
    SELECT min(first_run) AS inserted_in
    FROM arrivals ANTI JOIN silver_videos USING (video_id)
    WHERE video_id IS NOT NULL
    GROUP BY video_id
), totals AS (
    SELECT run_time,
           count(*) FILTER (lands_in = run_time) AS landed_rows,
           count(*) FILTER (processing_time < cutoff) AS expired_so_far,
           count(*) FILTER (processing_time >= cutoff) AS bronze_rows,
           (SELECT count(*) FROM new_videos WHERE inserted_in <= run_time) AS inserted_so_far
    FROM runs LEFT JOIN arrivals ON first_run <= run_time
    GROUP BY run_time
)
SELECT run_time, landed_rows,
       inserted_so_far - lag(inserted_so_far, 1, 0) OVER (ORDER BY run_time) AS inserted_videos,
       expired_so_far - lag(expired_so_far, 1, 0) OVER (ORDER BY run_time) AS expired_rows,
       bronze_rows,
       (SELECT count(*) FROM silver_videos) + inserted_so_far AS silver_rows,
       (SELECT count(video_id) FROM silver_videos) + inserted_so_far AS gold_videos
FROM totals
