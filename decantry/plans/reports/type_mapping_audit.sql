SELECT veh_type AS source_vehicle_type, vehicle_type_code, description, count(*) AS vehicles
FROM vehicles JOIN vehicle_type ON type_code = vehicle_type_code
GROUP BY ALL
