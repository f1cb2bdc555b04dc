-- Sessions a backfill inserts or advances.
WITH {decoded},
b AS (SELECT topic, session_id, max(time) AS new_time FROM valid_records GROUP BY ALL),
s AS (
  SELECT 'LogIn' AS topic, session_id, max(time) AS stored FROM login_sessions GROUP BY session_id
  UNION ALL SELECT 'LogOut', session_id, max(time) FROM logout_sessions GROUP BY session_id
)
SELECT b.topic, b.session_id, CASE WHEN s.stored IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.stored AS old_time, b.new_time
FROM b LEFT JOIN s ON b.topic = s.topic AND b.session_id = s.session_id
WHERE s.stored IS NULL OR s.stored < b.new_time
