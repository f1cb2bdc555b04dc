-- Sessions that logged in, out or both per UTC day of stored time.
WITH {decoded},
d AS (
  SELECT CAST(time AS DATE) AS day, session_id,
         count(*) FILTER (WHERE topic = 'LogIn') AS n_in, count(*) FILTER (WHERE topic = 'LogOut') AS n_out
  FROM valid_records GROUP BY ALL
)
SELECT day, count(*) FILTER (WHERE n_in > 0) AS login_sessions, count(*) FILTER (WHERE n_out > 0) AS logout_sessions,
       count(*) FILTER (WHERE n_in > 0 AND n_out > 0) AS both, sum(n_in) AS login_records, sum(n_out) AS logout_records
FROM d GROUP BY day
