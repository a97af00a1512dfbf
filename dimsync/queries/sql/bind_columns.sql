SELECT id, login_name AS loginName, nick_name AS nickName, user_level::BIGINT AS userLevel,
  province_id::VARCHAR AS provinceId, balance::VARCHAR AS balance,
  make_timestamp(epoch_us(create_time)) AS createTime,
  NULL::VARCHAR AS phone_num, NULL::VARCHAR AS op
FROM user_info
