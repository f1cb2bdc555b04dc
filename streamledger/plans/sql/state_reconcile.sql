-- Covered sessions missing from, or behind in, the stored tables.
WITH {decoded},
h AS (SELECT topic, "partition", max("offset") AS highest FROM offset_commits WHERE group_id = 'session-ingest' GROUP BY ALL),
e AS (
  SELECT v.topic, v.session_id, max(v.time) AS expected
  FROM valid_records v JOIN h ON v.topic = h.topic AND v."partition" = h."partition"
  WHERE v."offset" < h.highest GROUP BY ALL
),
s AS (
  SELECT 'LogIn' AS topic, session_id, max(time) AS stored FROM login_sessions GROUP BY session_id
  UNION ALL SELECT 'LogOut', session_id, max(time) FROM logout_sessions GROUP BY session_id
)
SELECT e.topic, e.session_id, e.expected, s.stored, CASE WHEN s.stored IS NULL THEN 'missing' ELSE 'behind' END AS status
FROM e LEFT JOIN s ON e.topic = s.topic AND e.session_id = s.session_id
WHERE s.stored IS NULL OR s.stored < e.expected
