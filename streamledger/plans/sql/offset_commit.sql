-- Next offset to read per partition after a run over every record.
SELECT 'session-ingest' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
FROM topic_records GROUP BY topic, "partition"
