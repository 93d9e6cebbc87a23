WITH gains AS (
    SELECT this.video_id, this.hour, this.views - before.views AS gain
    FROM {{hourly_views}} this
    JOIN {{hourly_views}} before ON before.video_id = this.video_id AND before.hour = this.hour - INTERVAL 1 HOUR
)
SELECT this.video_id, this.hour, this.gain, median(past.gain::DOUBLE) AS baseline
FROM gains this
JOIN gains past ON past.video_id = this.video_id AND past.hour < this.hour AND past.hour >= this.hour - INTERVAL 12 HOUR
GROUP BY ALL
HAVING count(*) >= 6 AND baseline > 0 AND this.gain > 3 * baseline
