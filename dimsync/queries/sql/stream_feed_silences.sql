WITH pauses AS (
  SELECT source_table, arrived_at AS silent_since,
    lead(arrived_at) OVER (PARTITION BY source_table ORDER BY arrived_at) AS resumed_at,
    epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM messages))) - epoch_us(arrived_at)
      AS micros
  FROM changes WHERE source_table IS NOT NULL
)
SELECT source_table, silent_since, resumed_at, micros // 1000000 AS silent_seconds
FROM pauses WHERE micros > 7200000000
