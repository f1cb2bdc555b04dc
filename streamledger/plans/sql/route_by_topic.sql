-- Deliveries per exact topic name and the sink each goes to.
SELECT topic,
       CASE WHEN topic = 'LogIn' THEN 'login' WHEN topic = 'LogOut' THEN 'logout' ELSE 'dead_letter' END AS route,
       count(*) AS deliveries
FROM topic_records
GROUP BY topic
