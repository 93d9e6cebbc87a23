WITH readers AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS sent_at,
           unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name
    FROM topic_messages
)
SELECT group_name, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
       min(sent_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending_at
FROM readers LEFT JOIN {{saved_positions}} USING (group_name, msg_partition)
GROUP BY ALL
