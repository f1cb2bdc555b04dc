-- Session state after offset batches of 100 applied in order, each twice.
WITH {decoded}
SELECT topic, session_id,
       CASE WHEN topic = 'LogIn' THEN arg_min(email, ("offset" // 100, "partition", "offset", "timestamp")) END AS email,
       max(time) AS time,
       CASE WHEN topic = 'LogOut'
            THEN max(time) > arg_min(time, ("offset" // 100, "partition", "offset", "timestamp")) END AS updated
FROM valid_records GROUP BY topic, session_id
