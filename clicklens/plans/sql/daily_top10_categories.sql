-- needs: actions, events
daily AS (
  SELECT date, category_id,
    count(*) FILTER (WHERE kind = 1) AS click_count,
    count(*) FILTER (WHERE kind = 2) AS order_count,
    count(*) FILTER (WHERE kind = 3) AS pay_count
  FROM events GROUP BY ALL
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
  category_id, click_count, order_count, pay_count
FROM daily QUALIFY rank <= 10
