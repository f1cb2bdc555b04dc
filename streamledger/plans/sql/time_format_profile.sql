-- Event-time layouts per topic: zone style, fraction digits, offsets seen.
WITH {decoded},
e AS (
  SELECT topic, time_text, event_micros,
         regexp_extract(time_text, '([Zz]|[+-]\d\d:\d\d)$', 1) AS zone_text
  FROM decoded
  WHERE topic IN ('LogIn', 'LogOut') AND strict_json AND lead = '{' AND time_type = 'VARCHAR'
),
z AS (
  SELECT topic,
         CASE WHEN event_micros IS NULL THEN 'invalid' WHEN upper(zone_text) = 'Z' THEN 'Z'
              WHEN zone_text <> '' THEN 'offset' ELSE 'none' END AS zone,
         CASE WHEN event_micros IS NOT NULL THEN length(regexp_extract(time_text, '\.(\d+)', 1))::INT END AS digits,
         zone_text
  FROM e
)
SELECT topic, zone, digits, count(*) AS "rows",
       coalesce(list_sort(list(DISTINCT zone_text) FILTER (WHERE zone = 'offset')), []) AS offsets
FROM z GROUP BY ALL
