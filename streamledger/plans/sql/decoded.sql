-- Every delivery decoded by its topic's schema: strict JSON, field types, event time, limits.
-- The relation other reference queries build on; it ends without a final SELECT list of its own.
src AS (
  SELECT topic, "partition", "offset", "timestamp", value IS NULL AS value_null,
         coalesce(decode(value), '') AS message
  FROM topic_records
),
hashed AS (
  SELECT *, sha1(message) AS message_hash,
         regexp_replace(message, '"(?:[^"\\]|\\.)*"', '""', 'g') AS skeleton,
         CASE WHEN json_valid(message) THEN message ELSE 'null' END AS safe
  FROM src
),
parsed AS (
  SELECT *,
         json_valid(message)
           AND NOT regexp_matches(skeleton, ',\s*[}\]]')
           AND NOT regexp_matches(skeleton, '(?i)(nan|inf)')
           AND (json_type(safe) <> 'OBJECT'
                OR len(json_keys(safe)) = len(list_distinct(json_keys(safe)))) AS strict_json,
         regexp_extract(message, '^[ \t\n\r]*(.)', 1) AS lead
  FROM hashed
),
fields AS (
  SELECT *,
         CASE WHEN strict_json AND lead = '{' THEN json_type(safe, '$.Email') END AS email_type,
         CASE WHEN strict_json AND lead = '{' THEN json_type(safe, '$.SessionId') END AS sid_type,
         CASE WHEN strict_json AND lead = '{' THEN json_type(safe, '$.Time') END AS time_type
  FROM parsed
),
texts AS (
  SELECT *,
         CASE WHEN email_type = 'VARCHAR' THEN json_extract_string(safe, '$.Email') END AS email_text,
         CASE WHEN sid_type = 'VARCHAR' THEN json_extract_string(safe, '$.SessionId') END AS sid_text,
         CASE WHEN time_type = 'VARCHAR' THEN json_extract_string(safe, '$.Time') END AS time_text
  FROM fields
),
time_parts AS (
  SELECT *,
         regexp_extract(time_text,
           '^(\d{4})-(\d\d)-(\d\d)(?:[Tt](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,16}))?)?([Zz]|[+-]\d\d:\d\d)?)?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS tp,
         regexp_matches(time_text,
           '^\d{4}-\d\d-\d\d(?:[Tt]\d\d:\d\d(?::\d\d(?:\.\d{1,16})?)?(?:[Zz]|[+-]\d\d:\d\d)?)?$') AS time_layout
  FROM texts
),
times AS (
  SELECT *,
         CASE WHEN time_layout
                   AND coalesce(nullif(tp.h, ''), '00')::INT <= 23
                   AND coalesce(nullif(tp.mi, ''), '00')::INT <= 59
                   AND coalesce(nullif(tp.s, ''), '00')::INT <= 59
                   AND (tp.z IN ('', 'Z', 'z')
                        OR (substr(tp.z, 2, 2)::INT * 60 + substr(tp.z, 5, 2)::INT <= 1080
                            AND substr(tp.z, 5, 2)::INT <= 59))
              THEN epoch_us(TRY_CAST(tp.y || '-' || tp.mo || '-' || tp.d || ' '
                                     || coalesce(nullif(tp.h, ''), '00') || ':' || coalesce(nullif(tp.mi, ''), '00')
                                     || ':' || coalesce(nullif(tp.s, ''), '00') AS TIMESTAMP))
                   + CAST(rpad(left(tp.f, 6), 6, '0') AS BIGINT)
                   - CASE WHEN tp.z IN ('', 'Z', 'z') THEN 0
                          ELSE (CASE WHEN left(tp.z, 1) = '-' THEN -1 ELSE 1 END)
                               * (substr(tp.z, 2, 2)::BIGINT * 60 + substr(tp.z, 5, 2)::BIGINT) * 60000000 END
         END AS event_micros
  FROM time_parts
),
rounded AS (
  SELECT *,
         event_micros - ((event_micros % 1000000) + 1000000) % 1000000
           + ((10 * ((3 * (((event_micros % 1000000) + 1000000) % 1000000) + 5000) // 10000) + 1) // 3) * 1000
           AS stored_micros
  FROM times
),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", message, message_hash, time_text, event_micros,
         strict_json, lead, time_type,
         CASE
           WHEN topic NOT IN ('LogIn', 'LogOut') THEN 'unknown_topic'
           WHEN value_null THEN 'null_value'
           WHEN NOT strict_json THEN 'malformed_json'
           WHEN lead = 'n' THEN 'json_null'
           WHEN lead <> '{' THEN 'not_object'
           WHEN sid_type NOT IN ('VARCHAR', 'NULL')
                OR (topic = 'LogIn' AND email_type NOT IN ('VARCHAR', 'NULL'))
                OR time_type <> 'VARCHAR' THEN 'bad_type'
           WHEN time_text IS NOT NULL AND event_micros IS NULL THEN 'bad_time'
           WHEN sid_text IS NULL OR time_text IS NULL OR (topic = 'LogIn' AND email_text IS NULL) THEN 'missing_field'
           WHEN length(sid_text) > 50 OR (topic = 'LogIn' AND length(email_text) > 100) THEN 'too_long'
           WHEN stored_micros < epoch_us(TIMESTAMP '1753-01-01 00:00:00')
                OR stored_micros > epoch_us(TIMESTAMP '9999-12-31 23:59:59.997') THEN 'time_out_of_range'
         END AS error,
         sid_text, email_text, stored_micros
  FROM rounded
),
valid_records AS (
  SELECT topic, "partition", "offset", "timestamp", message, message_hash, sid_text AS session_id,
         CASE WHEN topic = 'LogIn' THEN email_text END AS email, make_timestamp(stored_micros) AS time, event_micros
  FROM decoded WHERE error IS NULL
)
