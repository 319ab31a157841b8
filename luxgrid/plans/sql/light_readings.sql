SELECT message_id, pos, ingestion_time, sensor_id, sensor_set_id, "timestamp", light_intensity
FROM readings
WHERE sensor_id IS NOT NULL AND light_intensity IS NOT NULL AND "timestamp" IS NOT NULL
