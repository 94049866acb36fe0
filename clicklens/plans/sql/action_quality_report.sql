once AS (
  SELECT DISTINCT ON (action_id) *,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM visit_actions ORDER BY action_id
),
flags AS (
  SELECT o.*,
    coalesce(list_bool_or(list_transform(string_split(order_category_ids, ','), lambda e: NOT regexp_full_match(e, '-?[0-9]+'))), false)
    OR coalesce(list_bool_or(list_transform(string_split(order_product_ids, ','), lambda e: NOT regexp_full_match(e, '-?[0-9]+'))), false)
    OR coalesce(list_bool_or(list_transform(string_split(pay_category_ids, ','), lambda e: NOT regexp_full_match(e, '-?[0-9]+'))), false)
    OR coalesce(list_bool_or(list_transform(string_split(pay_product_ids, ','), lambda e: NOT regexp_full_match(e, '-?[0-9]+'))), false) AS bad_list
  FROM once o
)
SELECT 'repeated_row' AS "check", (SELECT count(*) - count(DISTINCT action_id) FROM visit_actions) AS bad_rows
UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE ts IS NULL) FROM flags
UNION ALL SELECT 'late_partition', count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> TRY_CAST(date AS DATE)) FROM flags
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM flags
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL)) FROM flags
UNION ALL SELECT 'unknown_city', count(*) FILTER (WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)) FROM flags
UNION ALL SELECT 'bad_list_element', count(*) FILTER (WHERE bad_list) FROM flags
UNION ALL SELECT 'empty_keyword', count(*) FILTER (WHERE search_keyword = '') FROM flags
