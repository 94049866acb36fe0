-- needs: actions, events
SELECT category_id, click_count, order_count, pay_count FROM category_counts
