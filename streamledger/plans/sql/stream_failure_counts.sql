-- Failure counts per topic and reason code, with the latest arrival.
WITH {decoded}
SELECT topic, error, count(*) AS deliveries, max("timestamp") AS last_seen FROM decoded WHERE error IS NOT NULL GROUP BY ALL
