-- needs: clicks
SELECT CAST(date_trunc('minute', event_time) AS DATE) AS date, CAST(hour(event_time) AS INTEGER) AS hour,
  CAST(minute(event_time) AS INTEGER) AS minute, ad_id, count(*) AS click_count
FROM clean_clicks GROUP BY ALL
