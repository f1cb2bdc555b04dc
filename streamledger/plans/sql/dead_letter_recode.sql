-- Each legacy dead letter with the code its payload gets today (as a record on its topic) and a hash check.
WITH topic_records AS (
  SELECT DISTINCT topic, "partition", "offset", CAST(NULL AS TIMESTAMPTZ) AS "timestamp", encode(message) AS value
  FROM dead_letters
),
{decoded},
codes AS (SELECT DISTINCT topic, "partition", "offset", message, error FROM decoded)
SELECT d.error_id, d.topic, d."partition", d."offset", c.error AS code, d.error AS legacy_error,
       lower(hex(d.message_hash)) = sha1(d.message) AS hash_ok
FROM dead_letters d
JOIN codes c ON c.topic = d.topic AND c."partition" = d."partition" AND c."offset" = d."offset" AND c.message = d.message
