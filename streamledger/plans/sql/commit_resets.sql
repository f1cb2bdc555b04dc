-- Commits whose offset is below the commit just before it.
WITH c AS (SELECT DISTINCT * FROM offset_commits),
o AS (
  SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, "offset") AS from_offset
  FROM c
)
SELECT group_id, topic, "partition", commit_time, from_offset, "offset" AS to_offset,
       from_offset - "offset" AS rewound, metadata
FROM o WHERE "offset" < from_offset
