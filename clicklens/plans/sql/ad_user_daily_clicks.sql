-- needs: clicks
SELECT date, user_id, ad_id, click_count FROM daily
