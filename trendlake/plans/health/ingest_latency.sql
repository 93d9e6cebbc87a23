WITH delays AS (
    SELECT date_trunc('hour', processing_time) AS landed_hour,
           date_diff('second', observed_at, date_trunc('second', processing_time)) AS delay
    FROM {{timed_bronze}}
    WHERE observed_at IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY landed_hour ORDER BY delay) AS reached,
           count(*) OVER (PARTITION BY landed_hour) AS total
    FROM delays
)
SELECT landed_hour, count(*) AS row_count,
       min(delay) FILTER (100 * reached >= 50 * total) AS p50_seconds,
       min(delay) FILTER (100 * reached >= 95 * total) AS p95_seconds,
       min(delay) FILTER (100 * reached >= 99 * total) AS p99_seconds,
       max(delay) AS max_seconds
FROM counted
GROUP BY ALL
