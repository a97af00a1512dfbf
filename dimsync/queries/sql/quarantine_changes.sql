SELECT seq, reason, sink_table, value FROM verdicts WHERE reason IS NOT NULL
UNION ALL
SELECT seq, 'malformed', NULL, value FROM messages WHERE malformed
