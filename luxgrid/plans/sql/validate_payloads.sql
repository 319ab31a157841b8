WITH checked AS (
    SELECT message_id, ingestion_time, data,
           CASE WHEN coalesce(json_valid(data), false) THEN json_type(data) END AS t
    FROM device_messages
), validated AS (
    SELECT *, CASE WHEN t IS NULL OR t = 'NULL' THEN 'invalid_json'
                   WHEN t = 'OBJECT' THEN NULL
                   WHEN t = 'ARRAY' AND json_array_length(data) = 0 THEN 'empty_array'
                   WHEN t = 'ARRAY' THEN NULL
                   ELSE 'wrong_type' END AS reject_reason
    FROM checked
)
SELECT message_id, ingestion_time, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN CASE WHEN t = 'OBJECT' THEN '[' || data || ']' ELSE data END END AS data
FROM validated
