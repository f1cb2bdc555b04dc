-- One row per failed position and payload, as offered to the dead-letter table.
WITH {decoded}
SELECT DISTINCT topic, "partition", "offset", message, message_hash, error FROM decoded WHERE error IS NOT NULL
