SELECT vehicle_id, isn AS source_isn, vin, personnel_id AS owner_national_id, make, model, color,
       year_built, veh_type AS source_vehicle_type, vehicle_type_code,
       fuel_desc AS source_fuel_desc, powertrain_code, powertrain_source
FROM vehicles
