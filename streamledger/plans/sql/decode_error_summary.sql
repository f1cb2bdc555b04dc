-- Failure counts per topic and reason code, distinct positions and share of the topic's rows.
WITH {decoded},
totals AS (SELECT topic, count(*) AS n FROM decoded GROUP BY topic)
SELECT d.topic, d.error, count(*) AS deliveries,
       count(DISTINCT (d."partition", d."offset", d.message_hash)) AS positions,
       count(*) / any_value(t.n) AS share
FROM decoded d JOIN totals t ON d.topic = t.topic
WHERE d.error IS NOT NULL GROUP BY d.topic, d.error
