-- Every delivery with position, broker time and payload text.
SELECT topic, "partition", "offset", "timestamp", decode(value) AS message FROM topic_records
