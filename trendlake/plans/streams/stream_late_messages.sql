SELECT msg_partition, msg_offset, observed_at,
       date_diff('second', observed_at, max(observed_at) OVER sent_before) AS seconds_behind
FROM {{decoded_messages}}
WINDOW sent_before AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 3600
