WITH arrivals AS (
    SELECT processing_time, date_diff('second', observed_at, max(observed_at) OVER landed_before) AS lateness
    FROM {{observations}}
    WINDOW landed_before AS (
        PARTITION BY video_id ORDER BY epoch_us(processing_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT processing_time::DATE AS landed_date, count(*) AS observations, count(*) FILTER (lateness > 0) AS overtaken,
       count(*) FILTER (lateness > 3600) AS over_one_hour, max(lateness) FILTER (lateness > 0) AS max_lateness_seconds
FROM arrivals
GROUP BY ALL
