-- The raw frame table with each (flight_id, frame_seq) once
SELECT DISTINCT ON (flight_id, frame_seq)
  flight_id, vehicle_id, frame_seq, timestamp, DesRoll, Roll, DesPitch, Pitch, DesYaw, Yaw,
  ErrRP, ErrYaw, abAccX, abAccY, abAccZ, abGyrX, abGyrY, abGyrZ, labels, received_at
FROM telemetry_frames
