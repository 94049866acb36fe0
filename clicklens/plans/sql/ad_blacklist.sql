-- needs: clicks
SELECT user_id FROM blacklist
