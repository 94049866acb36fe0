ad_fields AS (
  SELECT line, string_split(line, ' ') AS f FROM (SELECT DISTINCT line FROM ad_click_lines)
),
clicks AS (
  SELECT line, epoch_ms(CAST(f[1] AS BIGINT)) AS event_time, CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS date,
    f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id
  FROM ad_fields
  WHERE len(f) = 5 AND f[2] <> '' AND f[3] <> ''
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
),
daily AS (
  SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
),
blacklist AS (
  SELECT user_id FROM blocked_users WHERE user_id IS NOT NULL
  UNION
  SELECT user_id FROM daily WHERE click_count >= 100
),
clean_clicks AS (
  SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blacklist)
)
