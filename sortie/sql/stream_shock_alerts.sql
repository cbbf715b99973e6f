-- One alert per frame whose shock magnitude exceeds 50
SELECT flight_id, frame_seq, vehicle_id, timestamp, total_kinetic_shock_g, received_at
FROM (
  SELECT *, round(sqrt(abAccX * abAccX + abAccY * abAccY + abAccZ * abAccZ), 4) AS total_kinetic_shock_g
  FROM (SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames)
)
WHERE total_kinetic_shock_g > 50 AND NOT isnan(total_kinetic_shock_g)
