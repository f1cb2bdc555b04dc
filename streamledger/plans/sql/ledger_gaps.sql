-- Covered valid records that never reached the message ledger.
WITH {decoded},
h AS (SELECT topic, "partition", max("offset") AS highest FROM offset_commits WHERE group_id = 'session-ingest' GROUP BY ALL),
c AS (
  SELECT DISTINCT v.topic, v."partition", v."offset", v.message_hash
  FROM valid_records v JOIN h ON v.topic = h.topic AND v."partition" = h."partition"
  WHERE v."offset" < h.highest
)
SELECT * FROM c
WHERE NOT EXISTS (SELECT 1 FROM message_ledger m WHERE m.topic = c.topic AND m."partition" = c."partition"
                  AND m."offset" = c."offset" AND lower(hex(m.message_hash)) = c.message_hash)
