WITH outcomes AS (
    SELECT chart_id, fetched_at::DATE AS poll_date, coalesce(json_array_length(body, '$.items'), 0) AS items,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status <> 200 THEN 'error'
                WHEN body IS NULL THEN 'unreadable'
                WHEN items = 0 AND coalesce(json_type(body, '$.items'), 'NULL') IN ('NULL', 'ARRAY') THEN 'empty'
                ELSE 'good' END AS outcome
    FROM {{response_bodies}}
)
SELECT chart_id, poll_date,
       count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'error') AS http_errors,
       count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'empty') AS empty_charts,
       count(*) FILTER (outcome = 'good') AS good,
       sum(if(outcome = 'good', items, 0))::BIGINT AS item_count
FROM outcomes
GROUP BY ALL
