SELECT sensor_set_id, latitude, longitude, DATE '2026-03-09' AS start_date, DATE '2026-03-10' AS end_date
FROM sites
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
