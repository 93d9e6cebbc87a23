WITH titles AS (
    SELECT video_id, hour, title
    FROM {{observations}}
    WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, hour ORDER BY observed_at DESC, title DESC) = 1
), gains AS (
    SELECT since.video_id, since.hour, until.views - since.views AS gain
    FROM {{hourly_views}} since
    JOIN {{hourly_views}} until ON until.video_id = since.video_id AND until.hour = since.hour + INTERVAL 3 HOUR
)
SELECT this.video_id, this.hour, past.title AS old_title, this.title AS new_title,
       earlier.gain AS gain_before, later.gain AS gain_after,
       CASE WHEN earlier.gain > 0 THEN later.gain / earlier.gain END AS lift
FROM titles this
JOIN titles past ON past.video_id = this.video_id AND past.hour = this.hour - INTERVAL 1 HOUR
LEFT JOIN gains earlier ON earlier.video_id = this.video_id AND earlier.hour = this.hour - INTERVAL 4 HOUR
LEFT JOIN gains later ON later.video_id = this.video_id AND later.hour = this.hour
WHERE past.title <> this.title
