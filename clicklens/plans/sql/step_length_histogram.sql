-- needs: actions, sessions
buckets(bucket, lo, hi) AS (VALUES ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_30', 10, 29),
  ('30_60', 30, 59), ('60', 60, 9223372036854775807))
SELECT b.bucket, (SELECT count(*) FROM sessions s WHERE s.step_length BETWEEN b.lo AND b.hi) AS session_count
FROM buckets b
