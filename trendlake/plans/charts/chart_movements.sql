WITH entries AS {{poll_entries}}, compared AS (
    SELECT chart_id, turn, video_id, old_position, new_position
    FROM (SELECT chart_id, turn + 1 AS turn, video_id, position AS old_position FROM entries)
    FULL JOIN (SELECT chart_id, turn, video_id, position AS new_position FROM entries) USING (chart_id, turn, video_id)
)
SELECT poll_id, video_id, chart_id, fetched_at, old_position, new_position,
       CASE WHEN old_position IS NULL THEN 'entered'
            WHEN new_position IS NULL THEN 'left'
            WHEN new_position < old_position THEN 'up'
            ELSE 'down' END AS movement
FROM compared JOIN (SELECT DISTINCT chart_id, turn, poll_id, fetched_at FROM entries) USING (chart_id, turn)
WHERE turn > 1 AND old_position IS DISTINCT FROM new_position
