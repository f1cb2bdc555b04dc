-- Highest flushed offset per partition from the consumer log, against the committed position.
WITH f AS (
  SELECT regexp_extract(message, '^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$', 3) AS positions
  FROM consumer_log WHERE regexp_matches(message, '^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$')
),
i AS (SELECT unnest(string_split(positions, ', ')) AS item FROM f),
p AS (
  SELECT regexp_extract(item, '^(.*)\[(\d+)\]@(\d+)$', 1) AS topic,
         CAST(regexp_extract(item, '^(.*)\[(\d+)\]@(\d+)$', 2) AS INTEGER) AS "partition",
         CAST(regexp_extract(item, '^(.*)\[(\d+)\]@(\d+)$', 3) AS BIGINT) AS "offset"
  FROM i WHERE regexp_matches(item, '^(.*)\[(\d+)\]@(\d+)$')
),
c AS (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'session-ingest'),
pos AS (SELECT topic, "partition", arg_max("offset", (commit_time, "offset")) AS committed FROM c GROUP BY ALL),
fl AS (SELECT topic, "partition", max("offset") AS flushed FROM p GROUP BY ALL)
SELECT fl.topic, fl."partition", fl.flushed, pos.committed, pos.committed - (fl.flushed + 1) AS gap
FROM fl LEFT JOIN pos ON fl.topic = pos.topic AND fl."partition" = pos."partition"
