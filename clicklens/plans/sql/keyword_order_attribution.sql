-- needs: actions
orders AS (
  SELECT session_id, action_time, action_id, count(*) AS products FROM (
    SELECT session_id, action_time, action_id, unnest(string_split(order_product_ids, ',')) AS e FROM actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
  GROUP BY ALL
),
credited AS (
  SELECT o.session_id, o.action_id, o.products,
    arg_max(s.search_keyword, {'t': s.action_time, 'id': s.action_id}) AS search_keyword
  FROM orders o LEFT JOIN actions s ON s.session_id = o.session_id AND s.search_keyword <> ''
    AND (s.action_time < o.action_time OR (s.action_time = o.action_time AND s.action_id < o.action_id))
  GROUP BY ALL
)
SELECT search_keyword, count(*) AS order_count, CAST(sum(products) AS BIGINT) AS product_count,
  count(DISTINCT session_id) AS session_count
FROM credited GROUP BY ALL
