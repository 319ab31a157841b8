, light AS (
    SELECT * FROM readings WHERE sensor_id IS NOT NULL AND light_intensity IS NOT NULL AND "timestamp" IS NOT NULL
), ranked AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS observation_minute,
           row_number() OVER (PARTITION BY sensor_id, time_bucket(INTERVAL 1 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00')
                              ORDER BY "timestamp", ingestion_time ASC NULLS FIRST, message_id, pos) AS rn
    FROM light
)
