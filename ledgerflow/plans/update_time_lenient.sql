-- UPDATE_TIME as a lenient long for every status object holding it.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", value FROM status_msgs
), doc AS (
    SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value END AS v FROM rec
), f AS (
    SELECT "partition", "offset", v, json_type(v, '$.UPDATE_TIME') AS k FROM doc
    WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
)
SELECT "partition", "offset",
       CASE WHEN k IN ('UBIGINT', 'BIGINT') THEN coalesce(try_cast(json_extract(v, '$.UPDATE_TIME')::VARCHAR AS BIGINT), 0)
            WHEN k = 'DOUBLE' THEN coalesce(try_cast(trunc(json_extract(v, '$.UPDATE_TIME')::DOUBLE) AS BIGINT), 0)
            WHEN k = 'VARCHAR' THEN coalesce(
                 try_cast(trim(json_extract_string(v, '$.UPDATE_TIME')) AS BIGINT),
                 try_cast(trunc(try_cast(trim(json_extract_string(v, '$.UPDATE_TIME')) AS DOUBLE)) AS BIGINT), 0)
            WHEN k = 'BOOLEAN' THEN CASE WHEN json_extract(v, '$.UPDATE_TIME')::BOOLEAN THEN 1 ELSE 0 END
            ELSE 0 END::BIGINT AS update_time
FROM f WHERE k IS NOT NULL
