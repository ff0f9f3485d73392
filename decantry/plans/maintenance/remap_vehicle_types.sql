SELECT vin, veh_type AS source_vehicle_type, vehicle_type_code AS old_type_code, new_type_code
FROM vehicles
JOIN (VALUES ('PKW-A', 'CR'), ('OLD/VAN', 'VN'), ('MISC', 'CR')) AS added (veh_type, new_type_code)
    USING (veh_type)
WHERE vehicle_type_code <> new_type_code
