-- Folded session keys (trailing blanks cut, lower case) held by more than one stored row.
WITH k AS (
  SELECT 'login' AS kind, session_id FROM login_sessions
  UNION ALL SELECT 'logout', session_id FROM logout_sessions
)
SELECT kind, lower(rtrim(session_id, ' ')) AS folded_key, count(*) AS "rows",
       count(DISTINCT session_id) AS exact_keys, list_sort(list(DISTINCT session_id)) AS variants
FROM k GROUP BY ALL HAVING count(*) > 1
