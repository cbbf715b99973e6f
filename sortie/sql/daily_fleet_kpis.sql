-- Daily fleet KPIs by flight start date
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
, per_flight AS (
  SELECT flight_id, count(*) AS frames, count(*) FILTER (WHERE labels IS NULL OR labels <> 0) AS anomalous_ticks,
    sum(err) AS err_sum, count(err) AS err_n, max(shock) AS peak_shock
  FROM clean GROUP BY flight_id
), flight_seconds AS (
  SELECT flight_id, count(*) FILTER (WHERE first_label <> 'Normal Flight') AS anomalous_seconds FROM seconds GROUP BY 1
)
SELECT CAST(m.started_at AS DATE) AS day, count(*) AS flights, CAST(sum(p.frames) AS BIGINT) AS frames,
  sum(p.err_sum) / sum(p.err_n) AS avg_err, max(p.peak_shock) AS max_shock, CAST(sum(s.anomalous_seconds) AS BIGINT) AS anomalous_seconds
FROM per_flight p JOIN flight_seconds s USING (flight_id) JOIN manifest m USING (flight_id)
WHERE m.started_at IS NOT NULL GROUP BY 1
