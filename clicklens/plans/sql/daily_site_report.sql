-- needs: actions
days AS (
  SELECT CAST(action_time AS DATE) AS day, count(*) AS action_count, count(DISTINCT session_id) AS session_count,
    count(DISTINCT user_id) AS user_count, count(*) FILTER (WHERE search_keyword <> '') AS search_count,
    count(click_product_id) AS click_count, count(*) FILTER (WHERE order_product_ids <> '') AS order_count,
    count(*) FILTER (WHERE pay_product_ids <> '') AS pay_count,
    count(DISTINCT session_id) FILTER (WHERE pay_product_ids <> '') AS paying_sessions
  FROM actions GROUP BY ALL
)
SELECT *, CAST((200 * paying_sessions + session_count) // (2 * session_count) AS DOUBLE) / 100 AS pay_rate FROM days
