SELECT DISTINCT ON (action_id)
  action_id, TRY_CAST(date AS DATE) AS date, user_id, session_id, page_id, ts AS action_time,
  nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
  list_filter(list_transform(string_split(order_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS order_category_ids,
  list_filter(list_transform(string_split(order_product_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS order_product_ids,
  list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS pay_category_ids,
  list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS pay_product_ids,
  city_id
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions)
WHERE ts IS NOT NULL
ORDER BY action_id
