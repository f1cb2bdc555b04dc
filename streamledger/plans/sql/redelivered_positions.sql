-- Positions delivered more than once.
SELECT topic, "partition", "offset", count(*) AS deliveries,
       count(DISTINCT coalesce(sha1(decode(value)), 'null')) AS payloads,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
