WITH listings AS (
    SELECT DISTINCT video_id, channel, group_name, channel_id
    FROM {{poll_items}} LEFT JOIN {{channel_alias_groups}} USING (channel)
    WHERE channel_id IS NOT NULL
), seen AS (
    SELECT DISTINCT video_id, channel, group_name
    FROM bronze_observations LEFT JOIN {{channel_alias_groups}} USING (channel)
    WHERE video_id IS NOT NULL
), found AS (
    SELECT *
    FROM (
        SELECT video_id, 1 AS step, channel_id FROM seen JOIN listings USING (video_id)
        UNION
        SELECT seen.video_id, 2, channel_id FROM seen JOIN listings USING (channel)
        UNION
        SELECT seen.video_id, 3, channel_id FROM seen JOIN listings USING (group_name)
        UNION
        SELECT video_id, 4, NULL FROM seen)
    QUALIFY step = min(step) OVER (PARTITION BY video_id)
)
SELECT video_id, if(count(channel_id) = 1, min(channel_id), NULL) AS channel_id,
       ['video', 'name', 'alias', 'none'][step] AS matched_by, count(channel_id) AS candidates
FROM found
GROUP BY video_id, step
