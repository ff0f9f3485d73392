SELECT isn, column_name, vin, first(isn) OVER in_rank AS survivor_isn,
       first(lost_value) OVER in_rank AS kept_value, lost_value
FROM (SELECT * REPLACE (year_built::VARCHAR AS year_built) FROM ranked)
UNPIVOT INCLUDE NULLS (lost_value FOR column_name
                       IN (personnel_id, make, model, color, year_built, veh_type, fuel_desc))
WINDOW in_rank AS (PARTITION BY vin, column_name ORDER BY place)
QUALIFY kept_value IS DISTINCT FROM lost_value
