SELECT to_timestamp(floor(epoch(ingestion_time) / 60) * 60) AS window_start, sensor_set_id, sensor_id,
       CAST(sum(data_point_count) AS BIGINT) AS data_points, count(*) AS messages
FROM summaries
WHERE ingestion_time IS NOT NULL AND sensor_set_id IS DISTINCT FROM 'test'
GROUP BY ALL
