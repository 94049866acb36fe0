-- needs: actions, events
SELECT DISTINCT category_id FROM events
