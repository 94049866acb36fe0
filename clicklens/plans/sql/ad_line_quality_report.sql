-- needs: messages
SELECT 'malformed' AS "check", (SELECT count(*) FROM messages) - (SELECT count(*) FROM valid_messages) AS bad_rows
UNION ALL SELECT 'redelivered', (SELECT count(*) - count(DISTINCT line) FROM valid_messages)
UNION ALL SELECT 'late_hour', (SELECT count(*) FROM valid_messages WHERE epoch_ms(received_at) - epoch_ms(event_time) >= 3600000)
