-- needs: messages
SELECT msg_id, received_at, event_time, date, province, city, user_id, ad_id FROM valid_messages
