-- needs: actions
baskets AS (
  SELECT DISTINCT session_id, TRY_CAST(trim(e) AS BIGINT) AS product FROM (
    SELECT session_id, unnest(string_split(order_product_ids, ',')) AS e FROM actions)
  WHERE regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
),
singles AS (SELECT product, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS session_count
  FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, session_count, session_count / a.n AS confidence_ab, session_count / b.n AS confidence_ba,
  CAST(session_count AS DOUBLE) * (SELECT count(DISTINCT session_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b
