-- Hex SHA-1 of each delivery's payload; a null value hashes as the empty text.
SELECT topic, "partition", "offset", sha1(coalesce(decode(value), '')) AS message_hash
FROM topic_records
