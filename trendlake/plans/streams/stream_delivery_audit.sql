WITH sent AS MATERIALIZED (
    SELECT video_id, ingested_at, msg_timestamp FROM {{decoded_messages}}
), verdicts AS (
    SELECT response_id, chart_id, video_id,
           bool_or(msg_timestamp BETWEEN fetched_at - INTERVAL 1 HOUR AND fetched_at + INTERVAL 1 HOUR) AS arrived
    FROM {{response_items}} LEFT JOIN sent USING (video_id, ingested_at)
    WHERE video_id IS NOT NULL
    GROUP BY ALL
)
SELECT response_id, chart_id, count(*) AS expected, count(*) FILTER (arrived) AS delivered,
       count(*) FILTER (arrived IS NOT TRUE) AS undelivered
FROM verdicts
GROUP BY ALL
