-- The earliest arrival per topic and session, which decides its first values.
WITH {decoded}
SELECT topic, session_id, arg_min("partition", ("partition", "offset", "timestamp")) AS first_partition,
       arg_min("offset", ("partition", "offset", "timestamp")) AS first_offset,
       arg_min("timestamp", ("partition", "offset", "timestamp")) AS first_timestamp, count(*) AS records
FROM valid_records GROUP BY topic, session_id
