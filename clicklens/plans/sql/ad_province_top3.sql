-- needs: clicks
totals AS (SELECT date, province, ad_id, count(*) AS click_count FROM clean_clicks GROUP BY ALL)
SELECT date, province, CAST(row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank,
  ad_id, click_count
FROM totals QUALIFY rank <= 3
