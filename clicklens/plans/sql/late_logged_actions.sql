-- needs: actions
SELECT date, count(*) AS late_count, CAST(max(date_diff('day', CAST(action_time AS DATE), date)) AS INTEGER) AS max_days_late
FROM actions WHERE CAST(action_time AS DATE) < date GROUP BY ALL
