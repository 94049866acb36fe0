events AS (
  SELECT date, city_id, session_id, click_category_id AS category_id, 1 AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT date, city_id, session_id, TRY_CAST(trim(e) AS BIGINT), 2 FROM (SELECT date, city_id, session_id, unnest(string_split(order_category_ids, ',')) AS e FROM actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT date, city_id, session_id, TRY_CAST(trim(e) AS BIGINT), 3 FROM (SELECT date, city_id, session_id, unnest(string_split(pay_category_ids, ',')) AS e FROM actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
),
category_counts AS (
  SELECT category_id,
    count(*) FILTER (WHERE kind = 1) AS click_count,
    count(*) FILTER (WHERE kind = 2) AS order_count,
    count(*) FILTER (WHERE kind = 3) AS pay_count
  FROM events GROUP BY category_id
)
