actions AS (
  SELECT DISTINCT ON (action_id)
    action_id, TRY_CAST(date AS DATE) AS date, user_id, session_id, page_id, ts AS action_time,
    search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids,
    pay_category_ids, pay_product_ids, city_id
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM visit_actions)
  WHERE ts IS NOT NULL
  ORDER BY action_id
)
