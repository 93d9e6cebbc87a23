SELECT video_id, milestone::BIGINT AS milestone, observed_at AS reached_at, views,
       first_seen < observed_at AS seen_below
FROM (
    SELECT *, unnest([100000, 1000000, 10000000]) AS milestone
    FROM (SELECT *, min(observed_at) OVER (PARTITION BY video_id) AS first_seen FROM {{readings}}))
WHERE views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY observed_at) = 1
