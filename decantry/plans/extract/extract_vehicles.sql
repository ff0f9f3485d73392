SELECT isn,
       nullif(rtrim(reg_num, ' '), '') AS plate_no,
       nullif(rtrim(personnel_id, ' '), '') AS personnel_id,
       nullif(rtrim(car_details.make, ' '), '') AS make,
       nullif(rtrim(car_details.model, ' '), '') AS model,
       nullif(rtrim(car_details.color, ' '), '') AS color,
       year AS year_built,
       nullif(rtrim(vin, ' '), '') AS vin,
       nullif(rtrim(veh_type, ' '), '') AS veh_type,
       nullif(rtrim(fuel_desc, ' '), '') AS fuel_desc
FROM source_vehicles
