SELECT DISTINCT asked.isn, flat_vehicles.isn IS NOT NULL AS found, flat_vehicles.* EXCLUDE (isn)
FROM vehicle_corrections AS asked LEFT JOIN flat_vehicles ON flat_vehicles.isn = asked.isn
