-- needs: actions
payments AS (
  SELECT user_id, action_time, len(list_filter(string_split(pay_product_ids, ','),
    lambda e: regexp_full_match(trim(e), '[+-]?[0-9]+') AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL)) AS products
  FROM actions WHERE user_id IS NOT NULL
),
customers AS (
  SELECT user_id, CAST(max(action_time) AS DATE) AS last_payment_day, count(*) AS payment_count,
    CAST(sum(products) AS BIGINT) AS product_count
  FROM payments WHERE products > 0 GROUP BY user_id
)
SELECT *,
  1 + 5 * (rank() OVER (ORDER BY last_payment_day) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY product_count) - 1) // count(*) OVER () AS volume_score
FROM customers
