WITH minutes AS (
  SELECT sink_table, row_key, date_trunc('minute', arrived_at), count(*) AS times
  FROM writes GROUP BY ALL
)
SELECT sink_table,
  row_number() OVER (PARTITION BY sink_table ORDER BY sum(times) DESC, row_key)::INT AS rank_no,
  row_key, sum(times)::BIGINT AS writes,
  sum(times) / sum(sum(times)) OVER (PARTITION BY sink_table) AS write_share,
  max(times) AS peak_minute_writes
FROM minutes GROUP BY sink_table, row_key QUALIFY rank_no <= 10
