SELECT observation_minute, sensor_id, light_intensity AS smoothed_light_intensity, sensor_set_id
FROM ranked WHERE rn = 1
