-- Frames by the mission leg they fall in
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
), legs AS (
  SELECT DISTINCT ON (flight_id, leg_no) flight_id, leg_no, started_tick, lower(regexp_replace(phase, '^\s+|\s+$', '', 'g')) AS phase
  FROM mission_legs WHERE NOT isnan(started_tick)
), starts AS (
  SELECT DISTINCT ON (flight_id, started_tick) * FROM legs ORDER BY flight_id, started_tick, leg_no DESC
), placed AS (
  SELECT s.phase, c.fault_label, c.err, c.shock
  FROM clean c ASOF LEFT JOIN starts s ON c.flight_id = s.flight_id AND c.timestamp >= s.started_tick
)
SELECT phase, fault_label, count(*) AS record_count, count(*) / sum(count(*)) OVER (PARTITION BY phase) AS phase_share,
  avg(err) AS avg_rp_error, max(shock) AS peak_shock_g
FROM placed GROUP BY phase, fault_label
