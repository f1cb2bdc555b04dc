-- First email by arrival and maximum stored time per session of valid logins.
WITH {decoded}
SELECT session_id, arg_min(email, ("partition", "offset", "timestamp")) AS email, max(time) AS time
FROM valid_records WHERE topic = 'LogIn' GROUP BY session_id
