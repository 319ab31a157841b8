SELECT sensor_set_id, sensor_id FROM sensors WHERE sensor_set_id IS NOT NULL AND sensor_id <> ''
