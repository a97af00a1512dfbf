WITH source_rows AS (
  SELECT 'user_info' AS source_table, 1 AS table_no, id, to_json(users) AS image
  FROM (
    SELECT * REPLACE (
      balance::VARCHAR AS balance,
      strftime(make_timestamp(epoch_us(last_login)), '%Y-%m-%d %H:%M:%S') AS last_login,
      strftime(make_timestamp(epoch_us(create_time)), '%Y-%m-%d %H:%M:%S') AS create_time,
      strftime(make_timestamp(epoch_us(operate_time)), '%Y-%m-%d %H:%M:%S') AS operate_time)
    FROM user_info
  ) users
  UNION ALL
  SELECT 'sku_info', 2, id, to_json(articles)
  FROM (
    SELECT * REPLACE (
      price::VARCHAR AS price,
      strftime(make_timestamp(epoch_us(operate_time)), '%Y-%m-%d %H:%M:%S') AS operate_time)
    FROM sku_info
  ) articles
),
loaded AS (
  SELECT *, image::MAP(VARCHAR, VARCHAR) AS data, string_split(sink_columns, ',') AS listed
  FROM source_rows JOIN rule_snapshot USING (source_table)
)
SELECT sink_table, data[sink_row_key] AS row_key, sink_family AS family, qualifier,
  last(data[qualifier] ORDER BY table_no, id) AS value
FROM loaded, unnest(listed) AS pieces(qualifier)
WHERE sink_row_key IN listed AND row_key <> '' AND data[qualifier] IS NOT NULL
GROUP BY ALL
