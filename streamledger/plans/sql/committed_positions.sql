-- Latest commit per group and partition (ties to the larger offset), commit count, highest offset.
WITH c AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, topic, "partition",
       arg_max("offset", (commit_time, "offset")) AS position,
       max(commit_time) AS committed_at,
       count(*) AS commits,
       max("offset") AS highest
FROM c GROUP BY group_id, topic, "partition"
