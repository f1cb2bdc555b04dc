-- Flush batches of 100 records per topic in arrival order, failures included.
WITH {decoded},
n AS (
  SELECT topic, "partition", "timestamp", error,
         (row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") - 1) // 100 AS batch
  FROM decoded
)
SELECT topic, batch, count(*) AS "rows", count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(DISTINCT "partition") AS partitions
FROM n GROUP BY ALL
