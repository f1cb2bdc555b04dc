-- Sessions holding at least one percent of their topic's valid records.
WITH {decoded},
c AS (SELECT topic, session_id, count(*) AS n FROM valid_records GROUP BY ALL),
s AS (SELECT topic, session_id, n / sum(n) OVER (PARTITION BY topic) AS est_share FROM c)
SELECT topic, session_id, est_share FROM s WHERE est_share >= 0.01
