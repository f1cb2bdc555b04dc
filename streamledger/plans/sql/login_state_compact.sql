-- One login row per exact session id.
SELECT min(login_id) AS login_id, arg_min(email, login_id) AS email, max(time) AS time, session_id,
       min(insert_date) AS insert_date, max(update_date) AS update_date
FROM login_sessions GROUP BY session_id
