-- needs: messages
SELECT CAST(received_at AS DATE) AS arrival_date,
  count(*) FILTER (WHERE epoch_ms(received_at) - epoch_ms(event_time) < 60000) AS on_time,
  count(*) FILTER (WHERE epoch_ms(received_at) - epoch_ms(event_time) >= 60000 AND epoch_ms(received_at) - epoch_ms(event_time) < 3600000) AS minutes,
  count(*) FILTER (WHERE epoch_ms(received_at) - epoch_ms(event_time) >= 3600000 AND epoch_ms(received_at) - epoch_ms(event_time) < 86400000) AS hours,
  count(*) FILTER (WHERE epoch_ms(received_at) - epoch_ms(event_time) >= 86400000) AS days
FROM valid_messages GROUP BY ALL
