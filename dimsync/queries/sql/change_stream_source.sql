SELECT DISTINCT topic_partition, topic_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
  octet_length(value) AS value_bytes
FROM topic_records WHERE topic = 'topic_db'
QUALIFY min(epoch_us(appended_at)) OVER (PARTITION BY topic_partition ORDER BY topic_offset DESC)
  >= epoch_us(TIMESTAMP '2025-03-05')
