SELECT DISTINCT 'flat' AS office, * FROM flat_vehicles
UNION ALL BY NAME
SELECT 'source' AS office, isn, reg_num AS plate_no, personnel_id, car_details.*,
       year AS year_built, vin, veh_type, fuel_desc, class AS use_class, lease_pur, date_acq
FROM source_vehicles
