-- Payments with other than one status event per 5-minute window, no late drops.
-- The first/last fold is evaluated literally, entry by entry, with list_reduce.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", epoch_us("timestamp") // 1000 AS ts_ms, value FROM status_msgs
), timed AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st_ms,
           (ts_ms // 300000) * 300000 AS ws_ms,
           CASE WHEN json_valid(value) THEN value END AS v
    FROM rec
), f AS (
    SELECT *,
           v IS NOT NULL AND json_type(v) = 'OBJECT'
             AND json_type(v, '$.PAYMENT_ID') IS NOT NULL AND json_type(v, '$.UPDATE_TIME') IS NOT NULL
             AND json_type(v, '$.STATUS') IS NOT NULL AND json_type(v, '$.REASON_CODE') IS NOT NULL AS valid,
           value IS NOT NULL AND v IS NULL AS junk
    FROM timed WHERE TRUE
), t AS (
    SELECT "partition", "offset", ws_ms, valid,
           CASE WHEN valid THEN
             CASE json_type(v, '$.PAYMENT_ID') WHEN 'VARCHAR' THEN json_extract_string(v, '$.PAYMENT_ID')
                  WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
                  ELSE json_extract(v, '$.PAYMENT_ID')::VARCHAR END
           ELSE '' END AS pkey,
           CASE WHEN valid THEN
             '{ "STATUS":"' ||
             CASE json_type(v, '$.STATUS') WHEN 'VARCHAR' THEN json_extract_string(v, '$.STATUS')
                  WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
                  ELSE json_extract(v, '$.STATUS')::VARCHAR END ||
             '", "REASON_CODE":"' ||
             CASE json_type(v, '$.REASON_CODE') WHEN 'VARCHAR' THEN json_extract_string(v, '$.REASON_CODE')
                  WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
                  ELSE json_extract(v, '$.REASON_CODE')::VARCHAR END || '"}' END AS txt,
           CASE WHEN NOT valid THEN NULL
                WHEN json_type(v, '$.UPDATE_TIME') IN ('UBIGINT', 'BIGINT') THEN coalesce(try_cast(json_extract(v, '$.UPDATE_TIME')::VARCHAR AS BIGINT), 0)
                WHEN json_type(v, '$.UPDATE_TIME') = 'DOUBLE' THEN coalesce(try_cast(trunc(json_extract(v, '$.UPDATE_TIME')::DOUBLE) AS BIGINT), 0)
                WHEN json_type(v, '$.UPDATE_TIME') = 'VARCHAR' THEN coalesce(
                     try_cast(trim(json_extract_string(v, '$.UPDATE_TIME')) AS BIGINT),
                     try_cast(trunc(try_cast(trim(json_extract_string(v, '$.UPDATE_TIME')) AS DOUBLE)) AS BIGINT), 0)
                WHEN json_type(v, '$.UPDATE_TIME') = 'BOOLEAN' THEN CASE WHEN json_extract(v, '$.UPDATE_TIME')::BOOLEAN THEN 1 ELSE 0 END
                ELSE 0 END::BIGINT AS ut
    FROM f WHERE valid OR junk
), g AS (
    SELECT pkey, ws_ms,
           coalesce(list(txt ORDER BY "partition", "offset") FILTER (WHERE valid), []) AS events,
           coalesce(list(ut ORDER BY "partition", "offset") FILTER (WHERE valid), []) AS times
    FROM t GROUP BY pkey, ws_ms
), folded AS (
    SELECT *, list_reduce(
        list_prepend({'f': 0::BIGINT, 'l': 0::BIGINT}, list_transform(times, lambda x: {'f': x, 'l': x})),
        lambda acc, e: {
            'f': CASE WHEN acc.f = 0 OR acc.f > e.f THEN e.f ELSE acc.f END,
            'l': CASE WHEN (CASE WHEN acc.f = 0 OR acc.f > e.f THEN e.f ELSE acc.f END) = 0 OR acc.l < e.f
                      THEN e.f ELSE acc.l END}) AS fl
    FROM g
)
SELECT pkey AS payment_id,
       make_timestamp(ws_ms * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((ws_ms + 300000) * 1000)::TIMESTAMPTZ AS window_end,
       fl.f AS first_event, fl.l AS last_event, events
FROM folded WHERE len(events) <> 1
