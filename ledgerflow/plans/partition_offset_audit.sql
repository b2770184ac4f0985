-- Per topic and partition: landed rows, distinct records, offset range and gaps,
-- time range and records with a null value.
WITH all_rows AS (
    SELECT 'status_msgs' AS topic, * FROM status_msgs
    UNION ALL SELECT 'txn_msgs', * FROM txn_msgs
    UNION ALL SELECT 'card_msgs', * FROM card_msgs
    UNION ALL SELECT 'doc_msgs', * FROM doc_msgs
), per_record AS (
    SELECT topic, "partition", "offset", count(*) AS n_rows, bool_or(value IS NULL) AS is_null,
           min("timestamp") AS min_ts, max("timestamp") AS max_ts
    FROM all_rows GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition",
       sum(n_rows)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_records,
       (sum(n_rows) - count(*))::BIGINT AS n_repeated,
       min("offset")::BIGINT AS min_offset,
       max("offset")::BIGINT AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS n_gaps,
       min(min_ts) AS min_ts,
       max(max_ts) AS max_ts,
       count(*) FILTER (WHERE is_null)::BIGINT AS n_null_values
FROM per_record GROUP BY topic, "partition"
