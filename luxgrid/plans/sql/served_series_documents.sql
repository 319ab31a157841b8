, groups AS (
    SELECT sensor_id,
           to_timestamp(floor(epoch(observation_minute) / 900) * 900) AS observation_minute,
           sensor_set_id,
           CAST(round_even(sum(CAST(light_intensity AS DECIMAL(30, 10))) / count(*), 0) AS BIGINT) AS smoothed_light_intensity
    FROM ranked WHERE rn = 1
    GROUP BY ALL
), docs AS (
    SELECT sensor_id || '_' || strftime(timezone('UTC', observation_minute), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS doc_id, *,
           row_number() OVER (PARTITION BY sensor_id, observation_minute ORDER BY sensor_set_id DESC NULLS LAST) AS pick
    FROM groups
), series AS (
    SELECT doc_id, sensor_id, observation_minute, smoothed_light_intensity, sensor_set_id FROM docs WHERE pick = 1
)
