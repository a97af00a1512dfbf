WITH comments AS (SELECT data FROM first_inserts WHERE source_table = 'comment_info'),
requests AS (
  SELECT 'dim_user_info' AS sink_table, data['user_id'] AS row_key FROM comments
  UNION SELECT 'dim_sku_info', data['sku_id'] FROM comments
)
SELECT sink_table, row_key, coalesce(family, '') AS family, coalesce(qualifier, '') AS qualifier,
  value, value IS NOT NULL AS found
FROM requests LEFT JOIN replayed USING (sink_table, row_key)
WHERE row_key IS NOT NULL
