-- needs: actions, tasks, cohorts
ca AS (
  SELECT a.* FROM task_actions a JOIN cohorts c ON a.task_id = c.task_id AND a.session_id = c.session_id
),
ev AS (
  SELECT task_id, click_category_id AS category_id, 1 AS kind FROM ca WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT task_id, TRY_CAST(trim(e) AS BIGINT), 2 FROM (SELECT task_id, unnest(string_split(order_category_ids, ',')) AS e FROM ca)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT task_id, TRY_CAST(trim(e) AS BIGINT), 3 FROM (SELECT task_id, unnest(string_split(pay_category_ids, ',')) AS e FROM ca)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
),
counts AS (
  SELECT task_id, category_id,
    count(*) FILTER (WHERE kind = 1) AS click_count,
    count(*) FILTER (WHERE kind = 2) AS order_count,
    count(*) FILTER (WHERE kind = 3) AS pay_count
  FROM ev GROUP BY ALL
),
top AS (
  SELECT task_id, category_id FROM counts
  QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) <= 10
),
per_session AS (
  SELECT ca.task_id, ca.click_category_id AS category_id, ca.session_id, count(*) AS click_count
  FROM ca JOIN top ON top.task_id = ca.task_id AND top.category_id = ca.click_category_id
  GROUP BY ALL
)
SELECT task_id, category_id,
  CAST(row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
  session_id, click_count
FROM per_session QUALIFY rank <= 10
