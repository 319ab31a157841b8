SELECT sensor_set_id, sensor_set_id AS name, coalesce(nullif(timezone, ''), 'UTC') AS timezone, latitude, longitude,
       sensor_set_id = (SELECT min(sensor_set_id) FROM sites) AS is_selected
FROM sites
