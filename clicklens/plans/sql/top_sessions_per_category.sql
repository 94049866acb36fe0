-- needs: actions, events
top AS (
  SELECT category_id FROM category_counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
),
per_session AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM actions WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY ALL
)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
  session_id, click_count
FROM per_session QUALIFY rank <= 10
