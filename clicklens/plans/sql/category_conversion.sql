-- needs: actions, events
SELECT category_id, click_count, order_count, pay_count,
  CASE WHEN click_count = 0 THEN NULL ELSE CAST((200 * order_count + click_count) // (2 * click_count) AS DOUBLE) / 100 END AS order_rate,
  CASE WHEN order_count = 0 THEN NULL ELSE CAST((200 * pay_count + order_count) // (2 * order_count) AS DOUBLE) / 100 END AS pay_rate
FROM category_counts
