SELECT dense_rank() OVER (ORDER BY vin) AS vehicle_id, vin, place::INTEGER AS plate_seq, plate_no,
       isn AS source_isn
FROM ranked
WHERE place <= 3
