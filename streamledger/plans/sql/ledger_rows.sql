-- Valid records projected to the ledger's columns, repeats kept.
WITH {decoded}
SELECT topic, "partition", "offset", message, message_hash FROM valid_records
