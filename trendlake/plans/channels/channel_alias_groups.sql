WITH RECURSIVE uses AS (
    SELECT DISTINCT video_id, channel FROM bronze_observations WHERE video_id IS NOT NULL AND channel IS NOT NULL
), links AS (
    SELECT DISTINCT one.channel, other.channel AS linked FROM uses one JOIN uses other USING (video_id)
), reachable AS (
    SELECT channel, linked FROM links
    UNION
    SELECT reachable.channel, links.linked FROM reachable JOIN links ON links.channel = reachable.linked
), members AS (
    SELECT channel, min(linked) AS group_name FROM reachable GROUP BY channel
), sizes AS (
    SELECT group_name, count(DISTINCT channel) AS group_size, count(DISTINCT video_id) AS group_videos
    FROM members JOIN uses USING (channel)
    GROUP BY group_name
)
SELECT channel, group_name, group_size, group_videos
FROM members JOIN sizes USING (group_name)
