SELECT sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE "timestamp" > ingestion_time) AS future_readings,
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2020-01-01 00:00:00+00') AS unset_clock_readings,
       CAST(max(floor(epoch("timestamp") - epoch(ingestion_time))) FILTER (WHERE "timestamp" > ingestion_time) AS BIGINT) AS max_lead_seconds
FROM readings
WHERE sensor_id IS NOT NULL AND light_intensity IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY sensor_id
