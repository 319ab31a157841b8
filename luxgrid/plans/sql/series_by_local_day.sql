SELECT x.doc_id, x.sensor_id, x.sensor_set_id,
       CAST(timezone(coalesce(nullif(s.timezone, ''), 'UTC'), x.observation_minute) AS DATE) AS local_day,
       x.observation_minute, x.smoothed_light_intensity
FROM series x JOIN sites s USING (sensor_set_id)
