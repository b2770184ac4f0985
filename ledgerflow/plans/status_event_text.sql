-- History entry text for every status object holding STATUS and REASON_CODE.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", value FROM status_msgs
), doc AS (
    SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value END AS v FROM rec
), obj AS (
    SELECT * FROM doc WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
      AND json_type(v, '$.STATUS') IS NOT NULL AND json_type(v, '$.REASON_CODE') IS NOT NULL
)
SELECT "partition", "offset",
       '{ "STATUS":"' ||
       CASE json_type(v, '$.STATUS') WHEN 'VARCHAR' THEN json_extract_string(v, '$.STATUS')
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE json_extract(v, '$.STATUS')::VARCHAR END ||
       '", "REASON_CODE":"' ||
       CASE json_type(v, '$.REASON_CODE') WHEN 'VARCHAR' THEN json_extract_string(v, '$.REASON_CODE')
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE json_extract(v, '$.REASON_CODE')::VARCHAR END || '"}' AS event_text
FROM obj
