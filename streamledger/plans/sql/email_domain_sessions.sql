-- Sessions, distinct normalised emails and records per email domain of valid logins.
WITH {decoded},
l AS (
  SELECT session_id, lower(trim(email)) AS norm_email,
         CASE WHEN contains(email, '@') THEN lower(trim(regexp_extract(email, '[^@]*$'))) ELSE '' END AS domain
  FROM valid_records WHERE topic = 'LogIn'
)
SELECT domain, count(DISTINCT session_id) AS sessions, count(DISTINCT norm_email) AS emails, count(*) AS records
FROM l GROUP BY domain
