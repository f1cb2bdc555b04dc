-- Rows, failures, distinct valid sessions, share and payload bytes per source partition.
WITH {decoded},
p AS (
  SELECT topic, "partition", count(*) AS "rows", count(*) FILTER (WHERE error IS NOT NULL) AS failed,
         count(DISTINCT CASE WHEN error IS NULL THEN sid_text END) AS sessions,
         sum(strlen(message)) AS bytes
  FROM decoded GROUP BY ALL
)
SELECT topic, "partition", "rows", failed, sessions, "rows" / sum("rows") OVER (PARTITION BY topic) AS share, bytes FROM p
