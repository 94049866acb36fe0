-- needs: actions
SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count,
  string_agg(DISTINCT CAST(c.city_id AS VARCHAR) || ':' || c.city_name, ',' ORDER BY CAST(c.city_id AS VARCHAR) || ':' || c.city_name) AS city_infos
FROM actions a JOIN city_dim c ON a.city_id = c.city_id
WHERE a.click_product_id IS NOT NULL GROUP BY ALL
