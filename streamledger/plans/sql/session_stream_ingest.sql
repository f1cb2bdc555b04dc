-- Session state after all records: maximum time, first email, whether the time advanced.
WITH {decoded}
SELECT topic, session_id,
       CASE WHEN topic = 'LogIn' THEN arg_min(email, ("partition", "offset", "timestamp")) END AS email,
       max(time) AS time,
       CASE WHEN topic = 'LogOut' THEN max(time) > arg_min(time, ("partition", "offset", "timestamp")) END AS updated
FROM valid_records GROUP BY topic, session_id
