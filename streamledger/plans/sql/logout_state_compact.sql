-- One logout row per exact session id.
SELECT min(logout_id) AS logout_id, max(time) AS time, session_id,
       min(insert_date) AS insert_date, max(update_date) AS update_date
FROM logout_sessions GROUP BY session_id
