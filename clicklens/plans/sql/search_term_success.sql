-- needs: actions
searches AS (
  SELECT session_id, action_time, action_id, search_keyword,
    nfc_normalize(lower(trim(regexp_replace(search_keyword, '\s+', ' ', 'g')))) AS term,
    lead((action_time, action_id)) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS next_search
  FROM actions WHERE regexp_matches(search_keyword, '\S')),
judged AS (
  SELECT term, search_keyword, EXISTS (
    SELECT 1 FROM actions c
    WHERE c.session_id = s.session_id AND c.click_product_id IS NOT NULL
      AND (c.action_time, c.action_id) > (s.action_time, s.action_id)
      AND (s.next_search IS NULL OR (c.action_time, c.action_id) < s.next_search)) AS succeeds
  FROM searches s)
SELECT term, count(*) AS search_count, count(DISTINCT search_keyword) AS spelling_count,
  count(*) FILTER (succeeds) AS success_count,
  floor((200 * count(*) FILTER (succeeds) + count(*)) / (2 * count(*))) / 100 AS success_rate
FROM judged GROUP BY term
