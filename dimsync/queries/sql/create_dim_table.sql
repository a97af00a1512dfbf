SELECT sink_table, count(DISTINCT row_key) AS row_count, count(value) AS cell_count
FROM (FROM dim_cells UNION ALL BY NAME FROM rule_snapshot UNION ALL BY NAME FROM final_rules)
GROUP BY ALL
