, times AS (
    SELECT DISTINCT sensor_set_id, sensor_id, ingestion_time AS t
    FROM summaries
    WHERE ingestion_time IS NOT NULL AND sensor_set_id IS DISTINCT FROM 'test'
), stepped AS (
    SELECT *, lead(t) OVER (PARTITION BY sensor_set_id, sensor_id ORDER BY t) AS next_t FROM times
)
SELECT sensor_set_id, sensor_id, t AS last_ping, t + INTERVAL 900 SECOND AS alert_at,
       CASE WHEN next_t IS NOT NULL THEN next_t END AS recovered_at
FROM stepped
WHERE (next_t IS NOT NULL AND next_t > t + INTERVAL 900 SECOND)
   OR (next_t IS NULL AND TIMESTAMPTZ '2026-03-10 12:00:00+00' > t + INTERVAL 900 SECOND)
