SELECT message_id, count(*) AS copies, count(DISTINCT ingestion_time) AS distinct_landings,
       min(ingestion_time) AS first_landing, max(ingestion_time) AS last_landing
FROM device_messages
GROUP BY message_id
HAVING count(*) > 1
