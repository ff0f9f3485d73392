SELECT 'vehicle' AS entity, vin AS source_key, vehicle_id AS surrogate_id FROM vehicles
UNION ALL
SELECT 'fine', isn::VARCHAR, fine_id FROM fines
