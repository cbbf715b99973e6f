-- Timestamps held by several frames of a flight
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
)
SELECT flight_id, timestamp, count(*) AS frame_count,
  count(DISTINCT (DesRoll, Roll, DesPitch, Pitch, DesYaw, Yaw, ErrRP, ErrYaw, abAccX, abAccY, abAccZ, abGyrX, abGyrY, abGyrZ, labels)) AS payload_variants, min(frame_seq) AS first_frame_seq
FROM frames WHERE timestamp IS NOT NULL GROUP BY flight_id, timestamp HAVING count(*) >= 2
