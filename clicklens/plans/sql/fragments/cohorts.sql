session_tasks AS (SELECT * FROM valid_tasks WHERE valid AND task_type = 'session'),
task_actions AS (
  SELECT t.task_id, a.* FROM actions a JOIN session_tasks t ON a.date BETWEEN t.start_date AND t.end_date
),
task_sessions AS (
  SELECT task_id, session_id,
    (max(struct_pack(t := action_time, i := action_id, u := user_id))).u AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL AND search_keyword <> ''))), []) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
    min(action_time) AS start_time,
    CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
    count(*) AS step_length
  FROM task_actions GROUP BY task_id, session_id
),
cohorts AS (
  SELECT s.*
  FROM task_sessions s
  JOIN user_profiles u ON s.user_id = u.user_id
  JOIN session_tasks t ON s.task_id = t.task_id
  WHERE (t.start_age IS NULL OR t.end_age IS NULL OR coalesce(u.age BETWEEN t.start_age AND t.end_age, false))
    AND (t.professionals IS NULL OR coalesce(list_contains(t.professionals, u.professional), false))
    AND (t.cities IS NULL OR coalesce(list_contains(t.cities, u.city), false))
    AND (t.sex IS NULL OR coalesce(list_contains(list_filter(list_transform(string_split(t.sex, ','), lambda x: trim(x)), lambda x: length(x) > 0), u.sex), false))
    AND (t.keywords IS NULL OR coalesce(list_has_any(s.search_keywords, t.keywords), false))
    AND (t.category_ids IS NULL OR coalesce(list_has_any(s.click_category_ids, t.category_ids), false))
)
