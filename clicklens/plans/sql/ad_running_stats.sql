-- needs: clicks
SELECT date, province, city, ad_id, count(*) AS click_count FROM clean_clicks GROUP BY ALL
