task_fields AS (
  SELECT task_id, task_type, task_param,
    coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) AS is_object
  FROM task_requests
),
task_first AS (
  SELECT task_id, task_type, is_object,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.startDate[0]')), '') AS v_start,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.endDate[0]')), '') AS v_end,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.startAge[0]')), '') AS v_start_age,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.endAge[0]')), '') AS v_end_age,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.professionals[0]')), '') AS v_professionals,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.cities[0]')), '') AS v_cities,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.sex[0]')), '') AS v_sex,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.keywords[0]')), '') AS v_keywords,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.categoryIds[0]')), '') AS v_category_ids,
    nullif(trim(json_extract_string(CASE WHEN is_object THEN task_param END, '$.targetPageFlow[0]')), '') AS v_flow
  FROM task_fields
),
decoded_tasks AS (
  SELECT task_id, task_type,
    CAST(try_strptime(v_start, '%Y-%m-%d') AS DATE) AS start_date,
    CAST(try_strptime(v_end, '%Y-%m-%d') AS DATE) AS end_date,
    CASE WHEN regexp_full_match(v_start_age, '[+-]?[0-9]+') THEN TRY_CAST(v_start_age AS INTEGER) END AS start_age,
    CASE WHEN regexp_full_match(v_end_age, '[+-]?[0-9]+') THEN TRY_CAST(v_end_age AS INTEGER) END AS end_age,
    list_filter(list_transform(string_split(v_professionals, ','), lambda x: trim(x)), lambda x: length(x) > 0) AS professionals,
    list_filter(list_transform(string_split(v_cities, ','), lambda x: trim(x)), lambda x: length(x) > 0) AS cities,
    v_sex AS sex,
    list_filter(list_transform(string_split(v_keywords, ','), lambda x: trim(x)), lambda x: length(x) > 0) AS keywords,
    list_filter(list_transform(string_split(v_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS category_ids,
    list_filter(list_transform(string_split(v_flow, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS page_flow,
    is_object
  FROM task_first
),
valid_tasks AS (
  SELECT *, coalesce(is_object AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND task_type IN ('session', 'page', 'product')
    AND (task_type <> 'page' OR len(page_flow) >= 2), false) AS valid
  FROM decoded_tasks
)
