-- needs: actions
touches AS (
  SELECT user_id, click_product_id AS product_id, 'click' AS kind, {'t': action_time, 'id': action_id} AS moment
  FROM actions WHERE click_product_id IS NOT NULL
  UNION ALL
  SELECT user_id, TRY_CAST(trim(e) AS BIGINT), kind, moment FROM (
    SELECT user_id, unnest(string_split(order_product_ids, ',')) AS e, 'order' AS kind, {'t': action_time, 'id': action_id} AS moment FROM actions
    UNION ALL
    SELECT user_id, unnest(string_split(pay_product_ids, ',')), 'pay', {'t': action_time, 'id': action_id} FROM actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
),
first_click AS (SELECT user_id, product_id, min(moment) AS moment FROM touches WHERE kind = 'click' AND user_id IS NOT NULL GROUP BY ALL),
first_order AS (
  SELECT user_id, product_id, min(t.moment) AS moment FROM touches t JOIN first_click c USING (user_id, product_id)
  WHERE t.kind = 'order' AND t.moment > c.moment GROUP BY ALL
),
paid AS (
  SELECT DISTINCT user_id, product_id FROM touches t JOIN first_order o USING (user_id, product_id)
  WHERE t.kind = 'pay' AND t.moment > o.moment
),
counts AS (
  SELECT c.product_id, count(*) AS clicked_users, count(o.user_id) AS ordered_users, count(p.user_id) AS paid_users
  FROM first_click c LEFT JOIN first_order o USING (user_id, product_id) LEFT JOIN paid p USING (user_id, product_id)
  GROUP BY ALL
)
SELECT *, CAST((200 * ordered_users + clicked_users) // (2 * clicked_users) AS DOUBLE) / 100 AS order_rate,
  CASE WHEN ordered_users = 0 THEN 0.0
    ELSE CAST((200 * paid_users + ordered_users) // (2 * ordered_users) AS DOUBLE) / 100 END AS pay_rate
FROM counts
