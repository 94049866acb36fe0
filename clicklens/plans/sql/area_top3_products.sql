-- needs: actions
counts AS (
  SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count,
    string_agg(DISTINCT CAST(c.city_id AS VARCHAR) || ':' || c.city_name, ',' ORDER BY CAST(c.city_id AS VARCHAR) || ':' || c.city_name) AS city_infos
  FROM actions a JOIN city_dim c ON a.city_id = c.city_id
  WHERE a.click_product_id IS NOT NULL GROUP BY ALL
),
status AS (
  SELECT product_id, product_name,
    CASE WHEN json_valid(extend_info) AND json_type(CASE WHEN json_valid(extend_info) THEN extend_info END) = 'OBJECT'
          AND (json_extract_string(CASE WHEN json_valid(extend_info) THEN extend_info END, '$.product_status') = '0'
               OR TRY_CAST(json_extract_string(CASE WHEN json_valid(extend_info) THEN extend_info END, '$.product_status') AS DOUBLE) = 0)
         THEN 'Self' ELSE 'Third Party' END AS product_status
  FROM product_catalog
)
SELECT c.area,
  CASE WHEN c.area IN ('华北', '华东') THEN 'A级' WHEN c.area IN ('华南', '华中') THEN 'B级'
       WHEN c.area IN ('西北', '西南') THEN 'C级' ELSE 'D级' END AS area_level,
  CAST(row_number() OVER (PARTITION BY c.area ORDER BY c.click_count DESC, c.product_id) AS INTEGER) AS rank,
  c.product_id, c.city_infos, c.click_count, s.product_name, s.product_status
FROM counts c JOIN status s ON c.product_id = s.product_id
QUALIFY rank <= 3
