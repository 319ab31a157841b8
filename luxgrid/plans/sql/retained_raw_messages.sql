SELECT message_id, data, ingestion_time
FROM device_messages
WHERE ingestion_time IS NULL
   OR CAST(timezone('UTC', ingestion_time) AS DATE) >= DATE '2026-03-10' - INTERVAL 1825 DAY
