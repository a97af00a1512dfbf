WITH RECURSIVE categories AS (
  SELECT row_key AS id, info['parent_id'] AS parent_id
  FROM replayed_rows WHERE sink_table = 'dim_category_info'
),
walks AS (
  SELECT id AS category_id, [id] AS path, parent_id FROM categories
  UNION ALL
  SELECT category_id, [id] || path, categories.parent_id
  FROM walks JOIN categories ON id = walks.parent_id WHERE NOT list_contains(path, id)
),
ends AS (
  SELECT category_id,
    CASE WHEN parent_id IS NULL THEN 'rooted'
         WHEN list_contains(path, parent_id) THEN 'cycle' ELSE 'orphan' END AS status,
    CASE WHEN status <> 'cycle' THEN path END AS ids
  FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY category_id)
)
SELECT category_id, status, ids[1] AS top_id, (len(ids) - 1)::INT AS depth,
  array_to_string(ids, '/') AS id_path
FROM ends
