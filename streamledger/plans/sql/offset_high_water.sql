-- Deliveries, failures, largest offset and next offset per partition.
WITH {decoded}
SELECT topic, "partition", count(*) AS deliveries, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       max("offset") AS max_offset, max("offset") + 1 AS next_offset
FROM decoded GROUP BY topic, "partition"
