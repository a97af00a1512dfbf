WITH RECURSIVE categories AS (
  SELECT row_key AS id, info['parent_id'] AS parent_id
  FROM replayed_rows WHERE sink_table = 'dim_category_info'
),
subtrees AS (
  SELECT id AS category_id, id AS member_id FROM categories
  UNION
  SELECT category_id, id FROM subtrees JOIN categories ON parent_id = member_id
)
SELECT category_id, count(DISTINCT member_id) AS category_count, count(row_key) AS sku_count,
  count(row_key) FILTER (member_id = category_id) AS direct_sku_count,
  coalesce(sum(TRY_CAST(info['stock'] AS INT)), 0)::BIGINT AS total_stock
FROM subtrees
LEFT JOIN replayed_rows ON sink_table = 'dim_sku_info' AND info['category_id'] = member_id
GROUP BY category_id
