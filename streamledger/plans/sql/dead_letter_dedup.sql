-- Legacy dead letters without replayed repeats, keeping the first insert.
SELECT min(error_id) AS error_id, topic, "partition", "offset", lower(hex(message_hash)) AS message_hash,
       arg_min(message, error_id) AS message, arg_min(error, error_id) AS error, count(*) AS copies
FROM dead_letters GROUP BY topic, "partition", "offset", lower(hex(message_hash))
