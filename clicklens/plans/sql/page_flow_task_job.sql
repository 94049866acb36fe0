-- needs: actions, tasks
page_tasks AS (SELECT * FROM valid_tasks WHERE valid AND task_type = 'page'),
steps AS (
  SELECT task_id, CAST(i AS INTEGER) AS step, page_flow[i] AS from_page, page_flow[i + 1] AS to_page
  FROM page_tasks, range(1, len(page_flow)) AS r(i)
),
ta AS (
  SELECT t.task_id, a.* FROM actions a JOIN page_tasks t ON a.date BETWEEN t.start_date AND t.end_date
  WHERE a.page_id IS NOT NULL
),
th AS (
  SELECT * FROM (
    SELECT task_id, lag(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, action_id) AS from_page, page_id AS to_page
    FROM ta)
  WHERE from_page IS NOT NULL
),
counts AS (SELECT task_id, from_page, to_page, count(*) AS hop_count FROM th GROUP BY ALL),
views AS (SELECT task_id, page_id, count(*) AS view_count FROM ta GROUP BY ALL),
joined AS (
  SELECT s.task_id, s.step, s.from_page, s.to_page, coalesce(c.hop_count, 0) AS hop_count, coalesce(v.view_count, 0) AS first_views
  FROM steps s
  LEFT JOIN counts c ON c.task_id = s.task_id AND c.from_page = s.from_page AND c.to_page = s.to_page
  LEFT JOIN views v ON v.task_id = s.task_id AND v.page_id = s.from_page
),
with_den AS (
  SELECT *, CASE WHEN step = 1 THEN first_views ELSE lag(hop_count) OVER (PARTITION BY task_id ORDER BY step) END AS den
  FROM joined
)
SELECT task_id, step, from_page, to_page, hop_count,
  CASE WHEN den = 0 THEN (CASE WHEN hop_count = 0 THEN 0.0 END)
       ELSE CAST((200 * hop_count + den) // (2 * den) AS DOUBLE) / 100 END AS convert_rate
FROM with_den
