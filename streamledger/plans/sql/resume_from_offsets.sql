-- Records at or after the group's latest committed position of their partition.
WITH c AS (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'session-ingest'),
pos AS (SELECT topic, "partition", arg_max("offset", (commit_time, "offset")) AS position FROM c GROUP BY ALL)
SELECT t.topic, t."partition", t."offset", t."timestamp", decode(t.value) AS message
FROM topic_records t LEFT JOIN pos p ON t.topic = p.topic AND t."partition" = p."partition"
WHERE p.position IS NULL OR t."offset" >= p.position
