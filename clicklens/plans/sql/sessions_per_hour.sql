-- needs: actions, sessions
SELECT CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour, count(*) AS session_count
FROM sessions GROUP BY ALL
