-- Sessions whose valid logins carry two or more exact emails.
WITH {decoded}
SELECT session_id, count(DISTINCT email) AS emails,
       arg_min(email, ("partition", "offset", "timestamp")) AS kept_email,
       arg_max(email, (time, "partition", "offset", "timestamp")) AS latest_email,
       count(*) AS records
FROM valid_records WHERE topic = 'LogIn' GROUP BY session_id HAVING count(DISTINCT email) >= 2
