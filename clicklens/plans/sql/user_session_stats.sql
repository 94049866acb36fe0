-- needs: actions, sessions
SELECT user_id, count(*) AS session_count, CAST(sum(step_length) AS BIGINT) AS action_count,
  avg(visit_length) AS avg_visit_length
FROM sessions WHERE user_id IS NOT NULL GROUP BY ALL
