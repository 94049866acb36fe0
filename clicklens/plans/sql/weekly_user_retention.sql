-- needs: actions
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', action_time) AS DATE) AS week FROM actions WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY ALL),
active AS (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS active_users
  FROM weeks JOIN cohorts USING (user_id) GROUP BY ALL
)
SELECT cohort_week, weeks_after, cohort_users, active_users,
  CAST((200 * active_users + cohort_users) // (2 * cohort_users) AS DOUBLE) / 100 AS retention
FROM active JOIN sizes USING (cohort_week)
