-- needs: clicks
latest AS (SELECT date_trunc('minute', max(event_time)) AS m FROM clicks)
SELECT date_trunc('minute', event_time) AS minute_start, ad_id, count(*) AS click_count
FROM clean_clicks, latest
WHERE date_trunc('minute', event_time) BETWEEN latest.m - INTERVAL 59 MINUTE AND latest.m
GROUP BY ALL
