SELECT row_key, info['login_name'] AS login_name, info['name'] AS name, info['email'] AS email,
  TRY_CAST(info['user_level'] AS INT) AS user_level,
  TRY_CAST(info['birthday'] AS DATE) AS birthday,
  info['gender'] AS gender,
  TRY_CAST(info['province_id'] AS BIGINT) AS province_id,
  TRY_CAST(info['balance'] AS DECIMAL(16, 2)) AS balance,
  TRY_CAST(info['create_time'] AS TIMESTAMP) AS create_time,
  TRY_CAST(info['operate_time'] AS TIMESTAMP) AS operate_time
FROM replayed_rows WHERE sink_table = 'dim_user_info'
