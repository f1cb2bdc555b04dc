-- Positions carrying two or more distinct payload hashes, and the latest one.
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp", sha1(coalesce(decode(value), '')) AS h FROM topic_records
)
SELECT topic, "partition", "offset", list_sort(list(DISTINCT h)) AS hashes,
       arg_max(h, ("timestamp", h)) AS latest_hash
FROM r GROUP BY topic, "partition", "offset"
HAVING count(DISTINCT h) >= 2
