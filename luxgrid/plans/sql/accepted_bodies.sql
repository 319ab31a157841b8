-- Shared prefix: validation of every landed body.
WITH checked AS (
    SELECT message_id, ingestion_time, data,
           CASE WHEN coalesce(json_valid(data), false) THEN json_type(data) END AS t
    FROM device_messages
), validated AS (
    SELECT message_id, ingestion_time, data, t,
           CASE WHEN t IS NULL OR t = 'NULL' THEN 'invalid_json'
                WHEN t = 'OBJECT' THEN NULL
                WHEN t = 'ARRAY' AND json_array_length(data) = 0 THEN 'empty_array'
                WHEN t = 'ARRAY' THEN NULL
                ELSE 'wrong_type' END AS reject_reason
    FROM checked
), elements AS (
    SELECT v.message_id, v.ingestion_time, CAST(o.i - 1 AS INTEGER) AS pos, o.e
    FROM validated v,
         unnest(CAST(json_extract(CASE WHEN v.t = 'OBJECT' THEN '[' || v.data || ']' ELSE v.data END, '$[*]') AS JSON[])) WITH ORDINALITY AS o(e, i)
    WHERE v.reject_reason IS NULL
), typed AS (
    SELECT message_id, pos, ingestion_time, e,
           json_type(e) = 'OBJECT' AS is_object,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.sensor_id') END AS sensor_id,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.sensor_set_id') END AS sensor_set_id,
           CASE WHEN json_type(e, '$.light_intensity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.light_intensity') AS DOUBLE)
                WHEN json_type(e, '$.light_intensity') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.light_intensity') AS DOUBLE) END AS light_intensity,
           CASE WHEN json_type(e, '$.timestamp') = 'VARCHAR' THEN json_extract_string(e, '$.timestamp') END AS ts_text
    FROM elements
), readings AS (
    SELECT message_id, pos, ingestion_time, sensor_id, sensor_set_id,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(replace(ts_text, ' ', 'T') || CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) END AS "timestamp",
           light_intensity, is_object, e
    FROM typed
)
