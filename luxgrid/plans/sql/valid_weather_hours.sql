SELECT r.sensor_set_id, r.requested_at,
       CAST(strptime(h.t, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AT TIME ZONE 'UTC' AS "time",
       coalesce(r.hourly.temperature_2m[h.i], 0.0) AS temperature_2m,
       coalesce(r.hourly.precipitation[h.i], 0.0) AS precipitation,
       coalesce(r.hourly.relative_humidity_2m[h.i], 0.0) AS relative_humidity_2m,
       coalesce(r.hourly.cloud_cover[h.i], 0.0) AS cloud_cover,
       coalesce(r.hourly.visibility[h.i], 0.0) AS visibility,
       coalesce(r.hourly.soil_temperature_0cm[h.i], 0.0) AS soil_temperature_0cm,
       coalesce(r.hourly.soil_moisture_1_to_3cm[h.i], 0.0) AS soil_moisture_1_to_3cm,
       coalesce(r.hourly.uv_index[h.i], 0.0) AS uv_index,
       coalesce(r.hourly.uv_index_clear_sky[h.i], 0.0) AS uv_index_clear_sky,
       coalesce(r.hourly.shortwave_radiation[h.i], 0.0) AS shortwave_radiation,
       coalesce(r.hourly.direct_radiation[h.i], 0.0) AS direct_radiation,
       coalesce(r.hourly.wind_speed_10m[h.i], 0.0) AS wind_speed_10m
FROM weather_responses r, unnest(r.hourly."time") WITH ORDINALITY AS h(t, i)
WHERE regexp_full_match(h.t, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d')
  AND try_strptime(h.t, '%Y-%m-%dT%H:%M') IS NOT NULL
