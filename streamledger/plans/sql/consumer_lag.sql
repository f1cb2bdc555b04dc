-- Lag of the ingestion group per partition.
WITH c AS (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'session-ingest'),
pos AS (SELECT topic, "partition", arg_max("offset", (commit_time, "offset")) AS committed FROM c GROUP BY ALL),
r AS (
  SELECT t.topic, t."partition", t."offset", p.committed
  FROM topic_records t LEFT JOIN pos p ON t.topic = p.topic AND t."partition" = p."partition"
)
SELECT topic, "partition", max("offset") + 1 AS end_offset, any_value(committed) AS committed,
       greatest(max("offset") + 1 - coalesce(any_value(committed), min("offset")), 0) AS lag,
       count(*) FILTER (WHERE committed IS NULL OR "offset" >= committed) AS pending_rows
FROM r GROUP BY topic, "partition"
