-- Flights whose latest remarks and peak shock disagree
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT *, timestamp - LAG(timestamp) OVER (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq) AS delta
  FROM frames
), clean AS (
  SELECT flight_id, frame_seq, timestamp, labels, ErrRP,
    CASE WHEN isnan(ErrRP) THEN NULL ELSE ErrRP END AS err,
    CASE WHEN isnan(abAccX + abAccY + abAccZ) THEN NULL ELSE round(sqrt(abAccX * abAccX + abAccY * abAccY + abAccZ * abAccZ), 4) END AS shock,
    CASE labels WHEN 0 THEN 'Normal Flight' WHEN 1 THEN 'Attitude Drift'
      WHEN 2 THEN 'Critical Oscillation' WHEN 3 THEN 'Actuator Saturation'
      WHEN 4 THEN 'Avionics Freeze' ELSE 'Unknown Anomaly' END AS fault_label
  FROM deltas
  WHERE (delta IS NULL OR (delta > 0 AND delta < 500000)) AND timestamp IS NOT NULL
), manifest AS (
  SELECT DISTINCT ON (flight_id) flight_id, coalesce(contains(lower(remarks), 'hard landing'), false) AS reported
  FROM flight_logs ORDER BY flight_id, uploaded_at DESC
), peaks AS (
  SELECT flight_id, max(shock) AS max_shock FROM clean GROUP BY flight_id
)
SELECT flight_id, reported, coalesce(max_shock > 50, false) AS critical_trauma, max_shock
FROM manifest JOIN peaks USING (flight_id) WHERE reported <> coalesce(max_shock > 50, false)
