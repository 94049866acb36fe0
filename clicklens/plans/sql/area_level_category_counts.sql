-- needs: actions, events
tiers AS (
  SELECT city_id, CASE WHEN area IN ('华北', '华东') THEN 'A级' WHEN area IN ('华南', '华中') THEN 'B级'
    WHEN area IN ('西北', '西南') THEN 'C级' ELSE 'D级' END AS area_level
  FROM city_dim
)
SELECT t.area_level, e.category_id,
  count(*) FILTER (WHERE kind = 1) AS click_count,
  count(*) FILTER (WHERE kind = 2) AS order_count,
  count(*) FILTER (WHERE kind = 3) AS pay_count
FROM events e JOIN tiers t ON e.city_id = t.city_id GROUP BY ALL
