-- needs: actions, sessions
buckets(bucket, lo, hi) AS (VALUES ('1s_3s', 1, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9), ('10s_30s', 10, 29),
  ('30s_60s', 30, 59), ('1m_3m', 60, 179), ('3m_10m', 180, 599), ('10m_30m', 600, 1799), ('30m', 1800, 9223372036854775807))
SELECT b.bucket, (SELECT count(*) FROM sessions s WHERE s.visit_length BETWEEN b.lo AND b.hi) AS session_count
FROM buckets b
