-- Per vehicle and arrival hour: frames and fault frames (code not 0, NULL included)
SELECT vehicle_id, date_trunc('hour', received_at) AS hour,
  count(*) AS frames,
  count(*) FILTER (WHERE labels IS NULL OR labels <> 0) AS fault_frames
FROM (SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames)
GROUP BY vehicle_id, date_trunc('hour', received_at)
