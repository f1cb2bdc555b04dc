-- Resume position per partition rebuilt from the ledger and dead letters.
WITH s AS (
  SELECT topic, "partition", "offset" FROM message_ledger
  UNION ALL SELECT topic, "partition", "offset" FROM dead_letters
)
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(*) AS stored_rows FROM s GROUP BY ALL
