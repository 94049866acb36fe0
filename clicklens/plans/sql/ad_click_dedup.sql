-- needs: messages
SELECT line, count(*) AS copies, min(received_at) AS first_received_at FROM valid_messages GROUP BY line
