SELECT doc_id, CAST("date" AS TIMESTAMP) AT TIME ZONE 'UTC' AS "date", sensor_set_id, sunrise, sunset, daylight_duration,
       sunshine_duration, temperature_2m_max, temperature_2m_min, uv_index_max, uv_index_clear_sky_max, rain_sum,
       showers_sum, precipitation_sum, snowfall_sum, precipitation_hours, timezone, latitude, longitude, data_source, last_updated
FROM (
    SELECT sensor_set_id || '_' || strftime("date", '%Y-%m-%d') AS doc_id, *
    FROM daily ORDER BY "date" NULLS FIRST, sensor_set_id NULLS FIRST LIMIT 500
) WHERE sensor_set_id IS NOT NULL AND "date" IS NOT NULL
