WITH entries AS {{poll_entries}}, durations AS (
    SELECT poll_id, least(coalesce(date_diff('second', fetched_at, lead(fetched_at) OVER chart), 0), 7200) AS seconds
    FROM (SELECT DISTINCT chart_id, turn, poll_id, date_trunc('second', fetched_at) AS fetched_at FROM entries)
    WINDOW chart AS (PARTITION BY chart_id ORDER BY turn)
)
SELECT chart_id, video_id, count(*) AS polls, min(position) AS best_position, sum(seconds)::BIGINT AS listed_seconds,
       sum(if(position = 1, seconds, 0))::BIGINT AS top_seconds,
       sum(position * seconds) / nullif(sum(seconds), 0) AS mean_position
FROM entries JOIN durations USING (poll_id)
GROUP BY ALL
