SELECT h.sensor_set_id, CAST(timezone(coalesce(nullif(s.timezone, ''), 'UTC'), h."time") AS DATE) AS local_day, h."time",
       h.temperature_2m, h.precipitation, h.relative_humidity_2m, h.cloud_cover, h.visibility, h.soil_temperature_0cm,
       h.soil_moisture_1_to_3cm, h.uv_index, h.uv_index_clear_sky, h.shortwave_radiation, h.direct_radiation, h.wind_speed_10m
FROM hourly h JOIN sites s USING (sensor_set_id)
