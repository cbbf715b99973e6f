-- Per-flight data quality of raw frames
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
)
, copies AS (SELECT flight_id, count(*) AS n FROM telemetry_frames GROUP BY 1)
SELECT f.flight_id, count(*) AS frames, any_value(c.n) - count(*) AS retry_copies,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
  CAST(sum(coalesce(CAST(isnan(timestamp) AS INTEGER), 0) + coalesce(CAST(isnan(DesRoll) AS INTEGER), 0) + coalesce(CAST(isnan(Roll) AS INTEGER), 0) + coalesce(CAST(isnan(DesPitch) AS INTEGER), 0) + coalesce(CAST(isnan(Pitch) AS INTEGER), 0) + coalesce(CAST(isnan(DesYaw) AS INTEGER), 0) + coalesce(CAST(isnan(Yaw) AS INTEGER), 0) + coalesce(CAST(isnan(ErrRP) AS INTEGER), 0) + coalesce(CAST(isnan(ErrYaw) AS INTEGER), 0) + coalesce(CAST(isnan(abAccX) AS INTEGER), 0) + coalesce(CAST(isnan(abAccY) AS INTEGER), 0) + coalesce(CAST(isnan(abAccZ) AS INTEGER), 0) + coalesce(CAST(isnan(abGyrX) AS INTEGER), 0) + coalesce(CAST(isnan(abGyrY) AS INTEGER), 0) + coalesce(CAST(isnan(abGyrZ) AS INTEGER), 0)) AS BIGINT) AS nan_values,
  CAST(sum(CAST(DesRoll IS NULL AS INTEGER) + CAST(Roll IS NULL AS INTEGER) + CAST(DesPitch IS NULL AS INTEGER) + CAST(Pitch IS NULL AS INTEGER) + CAST(DesYaw IS NULL AS INTEGER) + CAST(Yaw IS NULL AS INTEGER) + CAST(ErrRP IS NULL AS INTEGER) + CAST(ErrYaw IS NULL AS INTEGER) + CAST(abAccX IS NULL AS INTEGER) + CAST(abAccY IS NULL AS INTEGER) + CAST(abAccZ IS NULL AS INTEGER) + CAST(abGyrX IS NULL AS INTEGER) + CAST(abGyrY IS NULL AS INTEGER) + CAST(abGyrZ IS NULL AS INTEGER)) AS BIGINT) AS null_sensor_values,
  count(*) FILTER (WHERE labels IS NULL) AS null_labels,
  count(*) FILTER (WHERE labels NOT BETWEEN 0 AND 4) AS unknown_labels
FROM frames f JOIN copies c USING (flight_id) GROUP BY f.flight_id
