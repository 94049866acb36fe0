-- needs: actions
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM actions WHERE click_category_id IS NOT NULL GROUP BY ALL
