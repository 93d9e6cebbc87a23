WITH polls AS (
    SELECT chart_id, date_trunc('second', fetched_at) AS polled, http_status IS NOT DISTINCT FROM 200 AS ok
    FROM {{response_bodies}}
), gaps AS (
    SELECT chart_id, lag(polled) OVER (PARTITION BY chart_id ORDER BY polled) AS last_success, polled AS next_success
    FROM polls
    WHERE ok
)
SELECT *, date_diff('second', last_success, next_success) AS gap_seconds,
       (SELECT count(*) FROM polls
        WHERE polls.chart_id = gaps.chart_id AND polled > last_success AND polled < next_success) AS failed_polls
FROM gaps
WHERE date_diff('second', last_success, next_success) > 7200
