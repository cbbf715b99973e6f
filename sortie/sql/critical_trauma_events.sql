-- Clean frames with shock above 50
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
), clean AS (
  SELECT *,
    CAST(floor(timestamp / 1000000) AS BIGINT) AS second_bucket,
    CASE labels WHEN 0 THEN 'Normal Flight' WHEN 1 THEN 'Attitude Drift'
      WHEN 2 THEN 'Critical Oscillation' WHEN 3 THEN 'Actuator Saturation'
      WHEN 4 THEN 'Avionics Freeze' ELSE 'Unknown Anomaly' END AS fault_label,
    CASE WHEN isnan(ErrRP) THEN NULL ELSE ErrRP END AS err,
    CASE WHEN isnan(total_kinetic_shock_g) THEN NULL ELSE total_kinetic_shock_g END AS shock
  FROM sanitized
  WHERE timestamp IS NOT NULL
)
SELECT flight_id, frame_seq, vehicle_id, timestamp, labels, total_kinetic_shock_g FROM clean WHERE shock > 50
