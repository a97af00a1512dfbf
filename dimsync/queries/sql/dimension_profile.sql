WITH counted AS (
  SELECT sink_table, family, qualifier, value, count(*) AS times FROM replayed GROUP BY ALL
)
SELECT sink_table, family, qualifier, sum(times)::BIGINT AS cells,
  sum(times) / max(table_rows) AS fill_rate, count(*) AS distinct_values,
  min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
  first(value ORDER BY times DESC, value) AS top_value, max(times) AS top_count
FROM counted
JOIN (SELECT sink_table, count(*) AS table_rows FROM replayed_rows GROUP BY ALL) USING (sink_table)
GROUP BY ALL
