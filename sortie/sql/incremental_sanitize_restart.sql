-- The resumable sanitize ends with the full sanitized table
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT *,
    LAG(timestamp) OVER w AS prev_ts,
    timestamp - LAG(timestamp) OVER w AS delta
  FROM frames
  WINDOW w AS (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq)
), sanitized AS (
  SELECT *,
    CASE labels WHEN 0 THEN '0_NORMAL_FLIGHT' WHEN 1 THEN '1_ATTITUDE_DRIFT'
      WHEN 2 THEN '2_CRITICAL_OSCILLATION' WHEN 3 THEN '3_ACTUATOR_SATURATION'
      WHEN 4 THEN '4_AVIONICS_FREEZE' ELSE 'UNKNOWN_ANOMALY' END AS operational_status,
    round(sqrt(abAccX * abAccX + abAccY * abAccY + abAccZ * abAccZ), 4) AS total_kinetic_shock_g
  FROM deltas
  WHERE delta IS NULL OR (delta > 0 AND delta < 500000)
)
SELECT flight_id, vehicle_id, frame_seq, timestamp, DesRoll, Roll, DesPitch, Pitch, DesYaw, Yaw, ErrRP, ErrYaw, abAccX, abAccY, abAccZ, abGyrX, abGyrY, abGyrZ, labels, operational_status, total_kinetic_shock_g FROM sanitized
