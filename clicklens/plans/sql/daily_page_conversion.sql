-- needs: actions
steps(step, from_page, to_page) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)),
daily_hops AS (
  SELECT * FROM (
    SELECT date, lag(page_id) OVER (PARTITION BY date, session_id ORDER BY action_time, action_id) AS from_page, page_id AS to_page
    FROM actions WHERE page_id IS NOT NULL)
  WHERE from_page IS NOT NULL
),
counts AS (SELECT date, from_page, to_page, count(*) AS hop_count FROM daily_hops GROUP BY ALL),
views AS (SELECT date, count(*) AS first_views FROM actions WHERE page_id = 1 GROUP BY ALL),
dated AS (SELECT d.date, st.* FROM (SELECT DISTINCT date FROM actions) d, steps st),
joined AS (
  SELECT dt.date, CAST(dt.step AS INTEGER) AS step, CAST(dt.from_page AS BIGINT) AS from_page, CAST(dt.to_page AS BIGINT) AS to_page,
    coalesce(c.hop_count, 0) AS hop_count, coalesce(v.first_views, 0) AS first_views
  FROM dated dt
  LEFT JOIN counts c ON c.date IS NOT DISTINCT FROM dt.date AND c.from_page = dt.from_page AND c.to_page = dt.to_page
  LEFT JOIN views v ON v.date IS NOT DISTINCT FROM dt.date
),
with_den AS (
  SELECT *, CASE WHEN step = 1 THEN first_views ELSE lag(hop_count) OVER (PARTITION BY date ORDER BY step) END AS den
  FROM joined
)
SELECT date, step, from_page, to_page, hop_count,
  CASE WHEN den = 0 THEN (CASE WHEN hop_count = 0 THEN 0.0 END)
       ELSE CAST((200 * hop_count + den) // (2 * den) AS DOUBLE) / 100 END AS convert_rate
FROM with_den
