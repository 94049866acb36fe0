-- needs: actions, sessions
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS v1, count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS v2,
    count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS v3, count(*) FILTER (WHERE visit_length BETWEEN 10 AND 29) AS v4,
    count(*) FILTER (WHERE visit_length BETWEEN 30 AND 59) AS v5, count(*) FILTER (WHERE visit_length BETWEEN 60 AND 179) AS v6,
    count(*) FILTER (WHERE visit_length BETWEEN 180 AND 599) AS v7, count(*) FILTER (WHERE visit_length BETWEEN 600 AND 1799) AS v8,
    count(*) FILTER (WHERE visit_length >= 1800) AS v9,
    count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS s1, count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS s2,
    count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS s3, count(*) FILTER (WHERE step_length BETWEEN 10 AND 29) AS s4,
    count(*) FILTER (WHERE step_length BETWEEN 30 AND 59) AS s5, count(*) FILTER (WHERE step_length >= 60) AS s6
  FROM sessions
)
SELECT n AS session_count,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v1 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_1s_3s_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v2 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_4s_6s_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v3 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_7s_9s_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v4 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_10s_30s_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v5 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_30s_60s_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v6 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_1m_3m_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v7 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_3m_10m_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v8 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_10m_30m_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * v9 + n) // (2 * n) AS DOUBLE) / 100 END AS visit_length_30m_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * s1 + n) // (2 * n) AS DOUBLE) / 100 END AS step_length_1_3_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * s2 + n) // (2 * n) AS DOUBLE) / 100 END AS step_length_4_6_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * s3 + n) // (2 * n) AS DOUBLE) / 100 END AS step_length_7_9_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * s4 + n) // (2 * n) AS DOUBLE) / 100 END AS step_length_10_30_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * s5 + n) // (2 * n) AS DOUBLE) / 100 END AS step_length_30_60_ratio,
  CASE WHEN n = 0 THEN 0.0 ELSE CAST((200 * s6 + n) // (2 * n) AS DOUBLE) / 100 END AS step_length_60_ratio
FROM c
