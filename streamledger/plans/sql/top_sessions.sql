-- The 20 sessions with most valid records per topic.
WITH {decoded},
c AS (
  SELECT topic, session_id, count(*) AS records, count(DISTINCT email) AS emails FROM valid_records GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, session_id) AS rank,
         records / sum(records) OVER (PARTITION BY topic) AS share
  FROM c
)
SELECT topic, rank::INT AS rank, session_id, records, share,
       CASE WHEN topic = 'LogIn' THEN emails ELSE 0 END AS distinct_emails
FROM r WHERE rank <= 20
