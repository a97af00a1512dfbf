SELECT row_id AS user_id, seq, TRY_CAST(data['create_time'] AS TIMESTAMP) AS register_time,
  register_time::DATE AS register_day
FROM first_inserts WHERE source_table = 'user_info' AND row_id <> ''
