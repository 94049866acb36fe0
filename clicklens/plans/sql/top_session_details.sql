-- needs: actions, events
top AS (
  SELECT category_id FROM category_counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
),
per_session AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM actions WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY ALL
),
leaders AS (
  SELECT session_id FROM per_session
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) <= 10
)
SELECT action_id, session_id, user_id, page_id, action_time, search_keyword, click_category_id, click_product_id
FROM actions WHERE session_id IN (SELECT session_id FROM leaders)
