-- Valid and failed deliveries and distinct positions per topic.
WITH {decoded}
SELECT topic, count(*) AS deliveries,
       count(*) FILTER (WHERE error IS NULL) AS valid_rows,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed_rows,
       count(DISTINCT ("partition", "offset", message_hash)) FILTER (WHERE error IS NULL) AS distinct_valid,
       count(DISTINCT ("partition", "offset", message_hash)) FILTER (WHERE error IS NOT NULL) AS distinct_failed
FROM decoded GROUP BY topic
