SELECT seq, 'malformed' AS reason, value FROM messages WHERE malformed
