-- Per status partition: landed rows, records, replays, producer retries and retry groups.
WITH per_record AS (
    SELECT DISTINCT "partition", "offset", "key", value, "timestamp" FROM status_msgs
), groups AS (
    SELECT "partition", count(*) AS n_offsets
    FROM per_record GROUP BY "partition", "key", value, "timestamp"
), rows_per_partition AS (
    SELECT "partition", count(*) AS n_rows FROM status_msgs GROUP BY "partition"
)
SELECT g."partition",
       r.n_rows::BIGINT AS n_rows,
       sum(g.n_offsets)::BIGINT AS n_records,
       (r.n_rows - sum(g.n_offsets))::BIGINT AS n_replayed,
       sum(g.n_offsets - 1)::BIGINT AS n_retries,
       count(*) FILTER (WHERE g.n_offsets >= 2)::BIGINT AS retry_groups
FROM groups g JOIN rows_per_partition r USING ("partition")
GROUP BY g."partition", r.n_rows
