messages AS (
  SELECT msg_id, timezone('UTC', received_at) AS received_at, line, string_split(line, ' ') AS f
  FROM ad_click_lines
),
valid_messages AS (
  SELECT msg_id, received_at, line, epoch_ms(CAST(f[1] AS BIGINT)) AS event_time,
    CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS date, f[2] AS province, f[3] AS city,
    CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id
  FROM messages
  WHERE len(f) = 5 AND f[2] <> '' AND f[3] <> ''
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
)
