-- needs: actions
SELECT page_id, count(*) AS view_count FROM actions WHERE page_id IS NOT NULL GROUP BY ALL
