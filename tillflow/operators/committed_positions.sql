-- The commit in force for each group and partition.
SELECT group_id, msg_partition, next_offset AS committed_offset
FROM consumer_commits
QUALIFY row_number() OVER (
    PARTITION BY group_id, msg_partition ORDER BY committed_at DESC, next_offset DESC
) = 1
