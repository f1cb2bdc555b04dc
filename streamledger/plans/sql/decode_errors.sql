-- Every failed delivery with its reason code, repeats kept.
WITH {decoded}
SELECT topic, "partition", "offset", message, message_hash, error FROM decoded WHERE error IS NOT NULL
