SELECT isn, reg_num, vin, coalesce(replace(vin[18:], ' ', '') <> '', false) AS deleted
FROM source_vehicles
