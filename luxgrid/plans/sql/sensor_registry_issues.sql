, light AS (
    SELECT * FROM readings WHERE sensor_id IS NOT NULL AND light_intensity IS NOT NULL AND "timestamp" IS NOT NULL
), latest AS (
    SELECT sensor_id, sensor_set_id AS reported_site FROM (
        SELECT sensor_id, sensor_set_id,
               row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, ingestion_time DESC NULLS LAST, message_id DESC, pos DESC) AS rn
        FROM light
    ) WHERE rn = 1
), joined AS (
    SELECT coalesce(s.sensor_id, l.sensor_id) AS sensor_id, s.sensor_set_id AS registered_site, l.reported_site,
           s.sensor_id IS NOT NULL AS registered, l.sensor_id IS NOT NULL AS reports
    FROM sensors s FULL OUTER JOIN latest l ON s.sensor_id = l.sensor_id
)
SELECT sensor_id,
       CASE WHEN NOT registered THEN 'unregistered'
            WHEN NOT reports THEN 'silent'
            ELSE 'moved' END AS issue,
       registered_site, reported_site
FROM joined
WHERE NOT registered OR NOT reports OR reported_site IS NULL OR registered_site IS DISTINCT FROM reported_site
