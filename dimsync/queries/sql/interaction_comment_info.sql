SELECT row_id AS comment_id, fact.seq, data['user_id'] AS user_id, data['sku_id'] AS sku_id,
  data['order_id'] AS order_id, data['appraise'] AS appraise, cell.value AS appraise_name,
  data['comment_txt'] AS comment_txt, commit_time AS comment_time
FROM first_inserts fact
LEFT JOIN cell_versions cell
  ON (sink_table, family, qualifier) = ('dim_code_dict', 'info', 'name')
  AND row_key = data['appraise']
  AND (cell.seq < fact.seq) IS NOT FALSE AND (fact.seq <= to_seq) IS NOT FALSE
WHERE source_table = 'comment_info'
