SELECT column_name, raw_value, count(*) AS row_count,
       count(*) / (SELECT count(DISTINCT isn) FROM flat_vehicles) AS share,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM (SELECT DISTINCT * FROM flat_vehicles)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (make, model, color, veh_type, fuel_desc))
GROUP BY column_name, raw_value
