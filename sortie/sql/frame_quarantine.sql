-- Raw frames failing a validation rule
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
)
SELECT flight_id, frame_seq,
  CASE WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN coalesce(isnan(DesRoll), false) OR coalesce(isnan(Roll), false) OR coalesce(isnan(DesPitch), false) OR coalesce(isnan(Pitch), false) OR coalesce(isnan(DesYaw), false) OR coalesce(isnan(Yaw), false) OR coalesce(isnan(ErrRP), false) OR coalesce(isnan(ErrYaw), false) OR coalesce(isnan(abAccX), false) OR coalesce(isnan(abAccY), false) OR coalesce(isnan(abAccZ), false) OR coalesce(isnan(abGyrX), false) OR coalesce(isnan(abGyrY), false) OR coalesce(isnan(abGyrZ), false) THEN 'nan_value'
       ELSE 'unknown_code' END AS reason
FROM frames
WHERE timestamp IS NULL OR coalesce(isnan(DesRoll), false) OR coalesce(isnan(Roll), false) OR coalesce(isnan(DesPitch), false) OR coalesce(isnan(Pitch), false) OR coalesce(isnan(DesYaw), false) OR coalesce(isnan(Yaw), false) OR coalesce(isnan(ErrRP), false) OR coalesce(isnan(ErrYaw), false) OR coalesce(isnan(abAccX), false) OR coalesce(isnan(abAccY), false) OR coalesce(isnan(abAccZ), false) OR coalesce(isnan(abGyrX), false) OR coalesce(isnan(abGyrY), false) OR coalesce(isnan(abGyrZ), false) OR labels IS NULL OR labels NOT BETWEEN 0 AND 4
