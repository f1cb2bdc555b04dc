-- Flushes, rows and busy milliseconds per host, handler and minute.
WITH f AS (
  SELECT host, log_time,
         regexp_extract(message, '^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$', 1) AS handler,
         CAST(regexp_extract(message, '^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$', 2) AS BIGINT) AS n,
         CAST(regexp_extract(message, '^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$', 4) AS BIGINT) AS ms
  FROM consumer_log
  WHERE regexp_matches(message, '^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$')
)
SELECT host, handler, date_trunc('minute', log_time) AS minute, count(*) AS flushes, sum(n) AS "rows", sum(ms) AS busy_ms
FROM f GROUP BY ALL
