WITH closing AS (
  SELECT * FROM replay_entries, (SELECT DISTINCT arrived_at::DATE AS snapshot_day FROM messages)
  WHERE sink_table = 'dim_sku_info' AND (arrived_at::DATE <= snapshot_day) IS NOT FALSE
  QUALIFY row_number() OVER (
      PARTITION BY snapshot_day, row_key, family, qualifier ORDER BY seq DESC) = 1
    AND bool_and(value IS NOT NULL) OVER (PARTITION BY snapshot_day, row_key ORDER BY seq DESC)
),
articles AS (
  SELECT snapshot_day, row_key AS sku_id,
    map_from_entries(list((qualifier, value)) FILTER (family = 'info')) AS info
  FROM closing GROUP BY ALL
)
SELECT snapshot_day, sku_id, TRY_CAST(info['price'] AS DECIMAL(16, 2)) AS price,
  TRY_CAST(info['stock'] AS BIGINT) AS stock, TRY_CAST(info['is_sale'] AS BOOLEAN) AS is_sale,
  info['brand_id'] AS brand_id
FROM articles
