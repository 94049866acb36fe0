sessions AS (
  SELECT session_id,
    (max(struct_pack(t := action_time, i := action_id, u := user_id))).u AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL AND search_keyword <> ''))), []) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
    min(action_time) AS start_time,
    CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
    count(*) AS step_length
  FROM actions GROUP BY session_id
)
