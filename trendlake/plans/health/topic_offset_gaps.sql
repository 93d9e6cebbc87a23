SELECT msg_partition, lag(msg_offset) OVER offsets + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER offsets - 1 AS missing_count,
       make_timestamp(epoch_us(lag(msg_timestamp) OVER offsets)) AS before_at,
       make_timestamp(epoch_us(msg_timestamp)) AS after_at
FROM topic_messages
WINDOW offsets AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
