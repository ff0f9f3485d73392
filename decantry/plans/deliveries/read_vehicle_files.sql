SELECT delivery_id, line_no, len(names)::INTEGER AS layout_fields, fields[1]::BIGINT AS isn,
       fields[2] AS plate_no, fields[3] AS personnel_id, fields[4] AS make, fields[5] AS model,
       fields[6] AS color, fields[7]::INTEGER AS year_built, fields[8] AS vin,
       fields[9] AS veh_type, fields[10] AS fuel_desc
FROM file_records
WHERE file_name = 'vehicles.csv' AND len(names) >= 7 AND problem IS NULL
