-- Field texts of PAYMENT_ID, STATUS and REASON_CODE for every status record
-- whose value is a strict JSON object.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", value FROM status_msgs
), doc AS (
    SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value END AS v FROM rec
), obj AS (
    SELECT * FROM doc WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
)
SELECT "partition", "offset",
       CASE json_type(v, '$.PAYMENT_ID') WHEN 'VARCHAR' THEN json_extract_string(v, '$.PAYMENT_ID')
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE json_extract(v, '$.PAYMENT_ID')::VARCHAR END AS payment_id,
       CASE json_type(v, '$.STATUS') WHEN 'VARCHAR' THEN json_extract_string(v, '$.STATUS')
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE json_extract(v, '$.STATUS')::VARCHAR END AS status,
       CASE json_type(v, '$.REASON_CODE') WHEN 'VARCHAR' THEN json_extract_string(v, '$.REASON_CODE')
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE json_extract(v, '$.REASON_CODE')::VARCHAR END AS reason_code
FROM obj
