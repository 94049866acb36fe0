-- needs: clicks
SELECT date, event_time, province, city, user_id, ad_id FROM clean_clicks
