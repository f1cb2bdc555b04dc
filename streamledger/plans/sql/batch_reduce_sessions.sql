-- All records as one batch reduced to one row per topic and session.
WITH {decoded}
SELECT topic, session_id,
       CASE WHEN topic = 'LogIn' THEN arg_min(email, ("partition", "offset", "timestamp")) END AS first_email,
       arg_min(time, ("partition", "offset", "timestamp")) AS first_time, max(time) AS max_time, count(*) AS records
FROM valid_records GROUP BY topic, session_id
