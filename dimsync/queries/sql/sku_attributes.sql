WITH members AS (
  SELECT row_key AS sku_id,
    unnest(map_entries(TRY_CAST(TRY_CAST(info['attrs'] AS JSON) AS MAP(VARCHAR, JSON)))) AS member
  FROM replayed_rows WHERE sink_table = 'dim_sku_info'
),
lists AS (
  SELECT sku_id, member.key AS attr_name,
    if(json_type(member.value) = 'ARRAY', member.value ->> '$[*]', [member.value ->> '$']) AS texts
  FROM members
)
SELECT sku_id, attr_name, (generate_subscripts(texts, 1) - 1)::INT AS element_no,
  unnest(texts) AS attr_value
FROM lists
