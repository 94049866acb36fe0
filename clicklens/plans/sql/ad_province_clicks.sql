-- needs: clicks
SELECT date, province, ad_id, count(*) AS click_count FROM clean_clicks GROUP BY ALL
