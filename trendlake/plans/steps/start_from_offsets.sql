SELECT msg_partition, msg_offset, text
FROM {{message_texts}}
LEFT JOIN (SELECT * FROM {{saved_positions}} WHERE group_name = 'archiver') USING (msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
