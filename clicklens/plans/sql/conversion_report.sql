-- needs: actions, hops
steps(step, from_page, to_page) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)),
counts AS (SELECT from_page, to_page, count(*) AS hop_count FROM hops GROUP BY ALL),
joined AS (
  SELECT st.step, st.from_page, st.to_page, coalesce(c.hop_count, 0) AS hop_count
  FROM steps st LEFT JOIN counts c ON c.from_page = st.from_page AND c.to_page = st.to_page
),
with_den AS (
  SELECT *, CASE WHEN step = 1 THEN (SELECT count(*) FROM actions WHERE page_id = 1)
    ELSE lag(hop_count) OVER (ORDER BY step) END AS den
  FROM joined
),
rates AS (
  SELECT step, from_page, to_page,
    CASE WHEN den = 0 THEN (CASE WHEN hop_count = 0 THEN 0.0 END)
         ELSE CAST((200 * hop_count + den) // (2 * den) AS DOUBLE) / 100 END AS convert_rate
  FROM with_den
)
SELECT string_agg(CAST(from_page AS VARCHAR) || '_' || CAST(to_page AS VARCHAR) || '=' || coalesce(CAST(convert_rate AS VARCHAR), 'null'), '|' ORDER BY step) AS report
FROM rates
