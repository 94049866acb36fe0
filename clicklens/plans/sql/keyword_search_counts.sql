-- needs: actions
SELECT search_keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count
FROM actions WHERE search_keyword <> '' GROUP BY ALL
