-- needs: actions
SELECT a.action_id, a.city_id, c.city_name, c.area, a.click_product_id AS product_id
FROM actions a JOIN city_dim c ON a.city_id = c.city_id
WHERE a.click_product_id IS NOT NULL
