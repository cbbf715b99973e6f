-- Runs of zero tracking error of a second or more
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
), ordered AS (
  SELECT *, coalesce(ErrRP = 0, false) AS state,
    LAG(coalesce(ErrRP = 0, false)) OVER w AS prev, LAG(timestamp) OVER w AS prev_t
  FROM clean WINDOW w AS (PARTITION BY flight_id ORDER BY timestamp, frame_seq)
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> state OR timestamp - prev_t >= 500000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY flight_id ORDER BY timestamp, frame_seq ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
)
SELECT flight_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS frames,
  count(*) FILTER (WHERE labels = 4) AS freeze_labelled
FROM numbered WHERE state GROUP BY flight_id, run HAVING max(timestamp) - min(timestamp) >= 1000000
