-- Each poll's videos at their first position. `turn` numbers a chart's polls that list any.
SELECT *, dense_rank() OVER (PARTITION BY chart_id ORDER BY fetched_at, poll_id) AS turn
FROM (
    SELECT chart_id, poll_id, fetched_at, video_id, min(chart_position) AS position
    FROM {{poll_items}}
    WHERE video_id IS NOT NULL
    GROUP BY ALL)
