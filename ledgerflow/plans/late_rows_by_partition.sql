-- Per status partition: records, out-of-order records, grace drops and the
-- largest lateness behind stream time.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", epoch_us("timestamp") // 1000 AS ts_ms FROM status_msgs
), timed AS (
    SELECT *,
           max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st_ms,
           max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ms,
           (ts_ms // 300000) * 300000 AS ws_ms
    FROM rec
)
SELECT "partition",
       count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE ts_ms < prior_ms)::BIGINT AS n_out_of_order,
       count(*) FILTER (WHERE ws_ms + 420000 <= st_ms)::BIGINT AS n_dropped,
       coalesce(max(st_ms - ts_ms), 0)::BIGINT AS max_lateness_ms
FROM timed GROUP BY "partition"
