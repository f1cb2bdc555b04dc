-- Session state from every record that has arrived.
WITH {decoded}
SELECT topic, session_id,
       CASE WHEN topic = 'LogIn' THEN arg_min(email, ("partition", "offset", "timestamp")) END AS email,
       max(time) AS time, count(*) AS records
FROM valid_records GROUP BY topic, session_id
