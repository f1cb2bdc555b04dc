-- Records of the right field types with a parseable time, against the table limits.
WITH {decoded}
SELECT topic, "partition", "offset", length(sid_text)::INT AS session_len,
       CASE WHEN topic = 'LogIn' THEN length(email_text)::INT END AS email_len, error AS violation
FROM decoded
WHERE error IS NULL OR error IN ('missing_field', 'too_long', 'time_out_of_range')
