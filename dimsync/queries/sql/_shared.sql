WITH
-- The change feed. Decimals are quoted before parsing, to keep their digits.
documents AS (
  SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value,
    TRY_CAST(regexp_replace(value, '(\w"\s*:\s*)(-?\d+[.eE][-+\deE]*|-0\b)', '\1"\2"', 'g') AS JSON)
      AS doc
  FROM change_log
),
messages AS (
  SELECT seq, arrived_at, value,
    json_type(doc) IS DISTINCT FROM 'OBJECT'
      OR coalesce(json_type(doc, '$.data'), 'NULL') NOT IN ('OBJECT', 'NULL') AS malformed,
    doc ->> 'database' AS database_name,
    doc ->> 'table' AS source_table,
    doc ->> 'type' AS op_type,
    TRY_CAST(doc ->> 'ts' AS BIGINT) AS ts,
    TRY_CAST(doc ->> 'xid' AS BIGINT) AS xid,
    TRY_CAST(doc ->> 'xoffset' AS BIGINT) AS xoffset,
    (doc ->> 'commit') = 'true' AS is_commit,
    TRY(make_timestamp(ts * 1000000)) AS commit_time,
    TRY_CAST(doc -> 'data' AS MAP(VARCHAR, VARCHAR)) AS data,
    TRY_CAST(doc -> 'old' AS MAP(VARCHAR, VARCHAR)) AS old,
    data['id'] AS row_id,
    cardinality(data)::INT AS column_count,
    (NOT malformed AND database_name = 'shop' AND column_count > 0
      AND op_type IN ('insert', 'update', 'delete', 'bootstrap-insert')) IS TRUE AS is_change
  FROM documents
),
changes AS (SELECT * FROM messages WHERE is_change),
first_inserts AS (
  SELECT * FROM changes WHERE op_type = 'insert' AND row_id IS NOT NULL
  QUALIFY seq = min(seq) OVER (PARTITION BY source_table, row_id)
),
order_lines AS (
  SELECT row_id AS line_id, seq, arrived_at, data['order_id'] AS order_id, data['sku_id'] AS sku_id,
    TRY_CAST(data['sku_num'] AS INT) AS sku_num,
    TRY_CAST(data['order_price'] AS DECIMAL(16, 2)) AS order_price,
    (sku_num * order_price::DECIMAL(27, 2))::DECIMAL(27, 2) AS amount,
    TRY_CAST(data['create_time'] AS TIMESTAMP) AS create_time
  FROM first_inserts WHERE source_table = 'order_detail'
),
placed_orders AS (
  SELECT row_id AS order_id, data['user_id'] AS user_id, data['province_id'] AS province_id
  FROM first_inserts WHERE source_table = 'order_info'
),

-- The rules. Preloaded ones are events with a null seq.
rule_records AS (
  SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    TRY_CAST(value AS JSON) AS doc, doc ->> 'op' AS op,
    doc -> (CASE WHEN op = 'd' THEN 'before' ELSE 'after' END) AS image
  FROM rule_log
),
rule_events AS (
  SELECT seq, arrived_at, op,
    image ->> 'source_table' AS source_table, image ->> 'sink_table' AS sink_table,
    image ->> 'sink_columns' AS sink_columns, image ->> 'sink_family' AS sink_family,
    image ->> 'sink_row_key' AS sink_row_key,
    (op = 'd') IS TRUE AS removes, (op IN ('r', 'c')) IS NOT TRUE AS drops
  FROM rule_records
  WHERE source_table IS NOT NULL AND sink_table IS NOT NULL AND sink_family IS NOT NULL
  UNION ALL
  SELECT NULL, NULL, 'r', source_table, sink_table, sink_columns, sink_family, sink_row_key,
    false, false
  FROM rule_snapshot
),
rule_versions AS (
  SELECT source_table, seq AS from_seq,
    lead(seq) OVER (PARTITION BY source_table ORDER BY seq NULLS FIRST) AS to_seq,
    sink_table, sink_columns, sink_family, sink_row_key
  FROM rule_events QUALIFY NOT removes
),
final_rules AS (SELECT * FROM rule_versions WHERE to_seq IS NULL),
table_turns AS (
  SELECT *, lag(NOT removes, 1, false) OVER history AS stood,
    row_number() OVER history AS turn_no
  FROM rule_events
  WINDOW history AS (PARTITION BY sink_table ORDER BY seq NULLS FIRST, source_table)
),
table_lives AS (
  SELECT sink_table, sink_family AS table_family, seq AS created_seq,
    (SELECT min(seq) FROM table_turns later
     WHERE later.sink_table = turn.sink_table AND later.turn_no > turn.turn_no AND later.drops)
      AS dropped_seq
  FROM table_turns turn WHERE NOT removes AND (drops OR NOT stood)
),

-- Routing under three rule sets: the preloaded rules, the final ones, and those in force.
rule_sets AS (
  SELECT 'preloaded' AS rule_set, * EXCLUDE (from_seq, to_seq)
  FROM rule_versions WHERE from_seq IS NULL
  UNION ALL BY NAME SELECT 'final' AS rule_set, * EXCLUDE (from_seq, to_seq) FROM final_rules
  UNION ALL BY NAME SELECT 'in force' AS rule_set, * FROM rule_versions
),
routed AS (
  SELECT changes.*, rule_set, from_seq AS rule_seq, sink_table, sink_family AS family, sink_row_key,
    map_from_entries(list_filter(map_entries(data),
      lambda member: member.key <> 'op_type' AND member.key IN string_split(sink_columns, ',')))
      AS kept,
    nullif(kept[sink_row_key], '') AS row_key
  FROM changes JOIN rule_sets USING (source_table)
  WHERE (seq >= from_seq) IS NOT FALSE AND (seq < to_seq) IS NOT FALSE
),
writes AS (SELECT * FROM routed WHERE rule_set = 'preloaded' AND row_key IS NOT NULL),
verdicts AS (
  SELECT seq, sink_table, value, dropped_seq,
    CASE WHEN row_key IS NULL THEN 'missing_row_key'
         WHEN table_family IS NULL THEN 'missing_table'
         WHEN op_type <> 'delete' AND family <> table_family THEN 'unknown_family' END AS reason
  FROM (
    SELECT routed.*, table_family, dropped_seq
    FROM routed LEFT JOIN table_lives life ON life.sink_table = routed.sink_table
      AND (seq >= created_seq) IS NOT FALSE AND (seq < dropped_seq) IS NOT FALSE
    WHERE rule_set = 'in force'
  )
),

-- Entries are cells with the seq that set them, and delete markers, whose value is null.
entries AS (
  SELECT rule_set, seq, arrived_at, sink_table, row_key, family,
    member.key AS qualifier, member.value AS value
  FROM routed, unnest(map_entries(kept)) AS members(member)
  WHERE op_type <> 'delete' AND row_key IS NOT NULL AND member.value IS NOT NULL
  UNION ALL BY NAME
  SELECT rule_set, seq, arrived_at, sink_table, row_key
  FROM routed WHERE op_type = 'delete' AND row_key IS NOT NULL
  UNION ALL BY NAME
  SELECT 'preloaded' AS rule_set, * FROM dim_cells
),
replay_entries AS (SELECT * FROM entries WHERE rule_set = 'preloaded'),
sync_entries AS (
  SELECT entries.*, dropped_seq
  FROM entries JOIN verdicts USING (seq) WHERE rule_set = 'in force' AND reason IS NULL
  UNION ALL BY NAME
  SELECT *, (SELECT min(seq) FROM rule_events WHERE drops AND sink_table = dim_cells.sink_table)
    AS dropped_seq
  FROM dim_cells
),
-- A cell stands if it is the latest of its kind and no delete of its row follows.
standing AS (
  SELECT * FROM entries WHERE rule_set <> 'in force'
  QUALIFY row_number() OVER (
      PARTITION BY rule_set, sink_table, row_key, family, qualifier ORDER BY seq DESC) = 1
    AND bool_and(value IS NOT NULL) OVER (
      PARTITION BY rule_set, sink_table, row_key ORDER BY seq DESC)
),
replayed AS (SELECT * FROM standing WHERE rule_set = 'preloaded'),
rebuilt AS (SELECT * FROM standing WHERE rule_set = 'final'),
-- What each table held when dropped_seq dropped it, or at the end if that is null.
synced AS (
  SELECT * FROM sync_entries
  QUALIFY row_number() OVER (
      PARTITION BY dropped_seq, sink_table, row_key, family, qualifier ORDER BY seq DESC) = 1
    AND bool_and(value IS NOT NULL) OVER (
      PARTITION BY dropped_seq, sink_table, row_key ORDER BY seq DESC)
),
replayed_rows AS (
  SELECT sink_table, row_key, count(*) AS cell_count, max(seq) AS put_seq,
    map_from_entries(list((qualifier, value)) FILTER (family = 'info')) AS info
  FROM replayed GROUP BY ALL
),
-- Every value that a cell had during the replay, from seq until before to_seq.
cell_versions AS (
  SELECT * FROM (
    SELECT *, least(
      lead(seq) OVER (PARTITION BY sink_table, row_key, family, qualifier ORDER BY seq NULLS FIRST),
      min(seq) FILTER (value IS NULL) OVER (PARTITION BY sink_table, row_key ORDER BY seq DESC)
    ) AS to_seq
    FROM replay_entries
  ) WHERE value IS NOT NULL
),
cell_changes AS (
  SELECT seq, sink_table, row_key, family, qualifier,
    ended.value AS old_value, begun.value AS new_value
  FROM (SELECT * REPLACE (to_seq AS seq) FROM cell_versions) ended
  FULL JOIN cell_versions begun USING (seq, sink_table, row_key, family, qualifier)
  WHERE seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
)
