WITH landed AS (
    SELECT row_number() OVER () AS rid, message_id, ingestion_time, data,
           CASE WHEN coalesce(json_valid(data), false) THEN json_type(data) END AS t
    FROM device_messages
), elements AS (
    SELECT l.rid, l.message_id, l.ingestion_time, CAST(o.i - 1 AS INTEGER) AS pos, o.e
    FROM landed l,
         unnest(CASE WHEN l.t = 'ARRAY' THEN CAST(json_extract(l.data, '$[*]') AS JSON[]) ELSE [CAST(l.data AS JSON)] END) WITH ORDINALITY AS o(e, i)
    WHERE l.t IS NOT NULL
), pings AS (
    SELECT rid, message_id, ingestion_time, pos,
           CASE WHEN json_exists(e, '$.sensor_id') THEN json_extract_string(e, '$.sensor_id') ELSE 'Unknown Sensor' END AS sensor_id,
           CASE WHEN json_exists(e, '$.sensor_set_id') THEN json_extract_string(e, '$.sensor_set_id') ELSE 'Unknown Sensor Set' END AS sensor_set_id
    FROM elements
    WHERE json_type(e) = 'OBJECT' AND NOT json_exists(e, '$.status')
), summaries AS (
    SELECT rid, message_id, ingestion_time, sensor_set_id, sensor_id, count(*) AS data_point_count
    FROM pings GROUP BY rid, message_id, ingestion_time, sensor_set_id, sensor_id
)
