-- Takes it that rule events and changes arrive in seq order.
SELECT sink_table, row_key, family, qualifier, value
FROM sync_entries
WHERE (arrived_at < '2025-03-10 12:00:00') IS NOT FALSE AND NOT EXISTS (
  FROM rule_events event WHERE event.seq = dropped_seq AND event.arrived_at < '2025-03-10 12:00:00')
QUALIFY row_number() OVER (
    PARTITION BY sink_table, row_key, family, qualifier ORDER BY seq DESC) = 1
  AND bool_and(value IS NOT NULL) OVER (PARTITION BY sink_table, row_key ORDER BY seq DESC)
