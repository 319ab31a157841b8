SELECT * FROM (
    SELECT sensor_set_id || '_' || strftime(timezone('UTC', "time"), '%Y-%m-%d_%H') AS doc_id, *
    FROM hourly ORDER BY "time" NULLS FIRST, sensor_set_id NULLS FIRST LIMIT 200
) WHERE sensor_set_id IS NOT NULL AND "time" IS NOT NULL
