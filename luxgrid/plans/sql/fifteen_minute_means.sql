SELECT sensor_id,
       to_timestamp(floor(epoch(observation_minute) / 900) * 900) AS observation_minute,
       sensor_set_id,
       CAST(round_even(sum(CAST(light_intensity AS DECIMAL(30, 10))) / count(*), 0) AS BIGINT) AS smoothed_light_intensity,
       TIMESTAMPTZ '2026-03-10 12:00:00+00' AS max_last_updated
FROM ranked WHERE rn = 1
GROUP BY ALL
