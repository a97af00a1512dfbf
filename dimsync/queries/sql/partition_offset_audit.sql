WITH offsets AS (
  SELECT topic, topic_partition, topic_offset, count(*) AS fetches,
    coalesce(max(octet_length(value)), 0) AS bytes,
    topic_offset - 1 - lag(topic_offset, 1, topic_offset - 1)
      OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS skipped
  FROM topic_records GROUP BY topic, topic_partition, topic_offset
)
SELECT topic, topic_partition, count(*) AS records, sum(fetches - 1)::BIGINT AS repeats,
  min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
  count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
  max(skipped) AS largest_gap, sum(bytes)::BIGINT AS total_bytes
FROM offsets GROUP BY ALL
