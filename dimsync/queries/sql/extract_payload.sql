SELECT seq, op_type, unnest(map_keys(data)) AS column_name, unnest(map_values(data)) AS value
FROM changes
