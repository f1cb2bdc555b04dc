-- Payloads written at two or more distinct positions of a topic.
WITH p AS (
  SELECT DISTINCT topic, sha1(decode(value)) AS message_hash, "partition", "offset"
  FROM topic_records WHERE value IS NOT NULL
)
SELECT topic, message_hash, count(*) AS positions, count(DISTINCT "partition") AS partitions,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM p GROUP BY topic, message_hash HAVING count(*) >= 2
