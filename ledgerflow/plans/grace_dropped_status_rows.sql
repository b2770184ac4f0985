-- Status records behind the 2-minute grace period of their 5-minute window,
-- with stream time the running maximum timestamp of the partition in offset order.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp", epoch_us("timestamp") // 1000 AS ts_ms FROM status_msgs
), timed AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st_ms,
           (ts_ms // 300000) * 300000 AS ws_ms
    FROM rec
)
SELECT "partition", "offset", "timestamp",
       make_timestamp(ws_ms * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp(st_ms * 1000)::TIMESTAMPTZ AS stream_time,
       (st_ms - ts_ms)::BIGINT AS lateness_ms
FROM timed
WHERE ws_ms + 300000 + 120000 <= st_ms
