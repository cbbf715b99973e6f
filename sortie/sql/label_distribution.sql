-- Fault-code mix of raw frames
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
)
SELECT labels, count(*) AS record_count,
  round(count(*) * 100e0 / sum(count(*)) OVER (), 2) AS percentage,
  round(avg(CASE WHEN isnan(ErrRP) THEN NULL ELSE ErrRP END), 4) AS avg_rp_error,
  round(avg(CASE WHEN isnan(ErrYaw) THEN NULL ELSE ErrYaw END), 4) AS avg_yaw_error,
  round(sqrt(max(CASE WHEN isnan(abAccX * abAccX + abAccY * abAccY + abAccZ * abAccZ) THEN NULL ELSE abAccX * abAccX + abAccY * abAccY + abAccZ * abAccZ END)), 4) AS max_total_shock_g
FROM frames GROUP BY labels ORDER BY labels NULLS LAST
