SELECT DISTINCT ON (action_id) *
FROM visit_actions
WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
ORDER BY action_id
