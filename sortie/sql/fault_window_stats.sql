-- Window counts and durations per class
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
), seconds AS (
  SELECT flight_id, second_bucket,
    avg(err) AS err_mean, max(shock) AS shock_max,
    first(fault_label ORDER BY timestamp, frame_seq) AS first_label
  FROM clean GROUP BY flight_id, second_bucket
), manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
)
, ordered AS (
  SELECT flight_id, timestamp, frame_seq, fault_label,
    LAG(fault_label) OVER w AS prev_label, LAG(timestamp) OVER w AS prev_t
  FROM clean WINDOW w AS (PARTITION BY flight_id ORDER BY timestamp, frame_seq)
), numbered AS (
  SELECT *, sum(CASE WHEN prev_label IS NULL OR prev_label <> fault_label OR timestamp - prev_t >= 500000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY flight_id ORDER BY timestamp, frame_seq ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
), windows AS (
  SELECT flight_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, any_value(fault_label) AS fault_label, count(*) AS record_count
  FROM numbered GROUP BY flight_id, run HAVING any_value(fault_label) <> 'Normal Flight'
)
SELECT fault_label, count(*) AS windows, CAST(sum(record_count) AS BIGINT) AS total_frames,
  avg((end_ts - start_ts) / 1e6) AS mean_duration_s, max((end_ts - start_ts) / 1e6) AS max_duration_s
FROM windows GROUP BY fault_label
