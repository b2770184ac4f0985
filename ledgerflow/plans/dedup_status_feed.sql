-- Each status record once, without producer retries (the first offset of each
-- partition's key, value and timestamp is kept).
SELECT "key", value, "partition", min("offset") AS "offset", "timestamp"
FROM status_msgs
GROUP BY "partition", "key", value, "timestamp"
