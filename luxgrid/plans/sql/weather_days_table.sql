WITH days AS (
    SELECT r.sensor_set_id, r.requested_at,
           CAST(try_strptime(d.t, '%Y-%m-%d') AS DATE) AS "date",
           CASE WHEN regexp_full_match(r.daily.sunrise[d.i], '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d')
                THEN CAST(try_strptime(r.daily.sunrise[d.i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS sunrise,
           CASE WHEN regexp_full_match(r.daily.sunset[d.i], '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d')
                THEN CAST(try_strptime(r.daily.sunset[d.i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS sunset,
           coalesce(r.daily.daylight_duration[d.i], 0.0) AS daylight_duration,
           coalesce(r.daily.sunshine_duration[d.i], 0.0) AS sunshine_duration,
           coalesce(r.daily.temperature_2m_max[d.i], 0.0) AS temperature_2m_max,
           coalesce(r.daily.temperature_2m_min[d.i], 0.0) AS temperature_2m_min,
           coalesce(r.daily.uv_index_max[d.i], 0.0) AS uv_index_max,
           coalesce(r.daily.uv_index_clear_sky_max[d.i], 0.0) AS uv_index_clear_sky_max,
           coalesce(r.daily.rain_sum[d.i], 0.0) AS rain_sum,
           coalesce(r.daily.showers_sum[d.i], 0.0) AS showers_sum,
           coalesce(r.daily.precipitation_sum[d.i], 0.0) AS precipitation_sum,
           coalesce(r.daily.snowfall_sum[d.i], 0.0) AS snowfall_sum,
           coalesce(r.daily.precipitation_hours[d.i], 0.0) AS precipitation_hours
    FROM weather_responses r, unnest(r.daily."time") WITH ORDINALITY AS d(t, i)
), ranked AS (
    SELECT d.*, s.timezone, s.latitude, s.longitude,
           row_number() OVER (PARTITION BY d."date", d.sensor_set_id ORDER BY d.requested_at DESC) AS rn
    FROM days d JOIN sites s USING (sensor_set_id)
), daily AS (
    SELECT "date", sensor_set_id, sunrise, sunset, daylight_duration, sunshine_duration, temperature_2m_max,
           temperature_2m_min, uv_index_max, uv_index_clear_sky_max, rain_sum, showers_sum, precipitation_sum,
           snowfall_sum, precipitation_hours, timezone, latitude, longitude, 'open-meteo' AS data_source,
           requested_at AS last_updated
    FROM ranked WHERE rn = 1
)
