hops AS (
  SELECT * FROM (
    SELECT date, session_id, action_id,
      lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS from_page,
      page_id AS to_page
    FROM actions WHERE page_id IS NOT NULL)
  WHERE from_page IS NOT NULL
)
