-- needs: actions, events
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
  category_id, click_count, order_count, pay_count
FROM category_counts
QUALIFY rank <= 10
