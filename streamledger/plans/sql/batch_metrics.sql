-- Per flush batch of 100: rows, valid and failed, distinct sessions, largest offset per partition.
WITH {decoded},
n AS (
  SELECT topic, "partition", "offset", error, sid_text,
         (row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") - 1) // 100 AS batch
  FROM decoded
),
p AS (SELECT topic, batch, "partition", max("offset") AS m FROM n GROUP BY ALL)
SELECT n.topic, n.batch, count(*) AS received, count(*) FILTER (WHERE error IS NULL) AS valid,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(DISTINCT sid_text) FILTER (WHERE error IS NULL) AS sessions,
       (SELECT list(p."partition" || '@' || p.m ORDER BY p."partition") FROM p
        WHERE p.topic = n.topic AND p.batch = n.batch) AS max_offsets
FROM n GROUP BY n.topic, n.batch
