-- needs: actions, sessions
hourly AS (
  SELECT CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour, count(*) AS session_count
  FROM sessions GROUP BY ALL
),
days AS (SELECT 100 // count(DISTINCT start_date) AS per_day FROM hourly),
with_day AS (
  SELECT h.*, sum(session_count) OVER (PARTITION BY start_date) AS day_count FROM hourly h
)
SELECT start_date, start_hour, session_count, CAST(day_count AS BIGINT) AS day_count,
  CAST(least(session_count, (session_count * per_day) // day_count) AS BIGINT) AS quota
FROM with_day, days
