SELECT table_name, size AS expected, size AS actual, broken AS broken_references,
       if(broken = 0, 'OK', 'MISMATCH') AS status
FROM (SELECT 'code_lookup', count(*), 0 FROM code_lookup WHERE domain <> 'POWERTRAIN'
      UNION ALL SELECT 'powertrain_type', count(*), 0 FROM code_lookup WHERE domain = 'POWERTRAIN'
      UNION ALL SELECT 'vehicle_type', count(*), 0 FROM vehicle_type
      UNION ALL SELECT 'vehicle_type_map', count(*),
                       count(*) FILTER (type_code NOT IN (SELECT type_code FROM vehicle_type))
                FROM vehicle_type_map
      UNION ALL SELECT 'vin_powertrain_rule', count(*),
                       count(*) FILTER (powertrain_code NOT IN (
                           SELECT code FROM code_lookup WHERE domain = 'POWERTRAIN'))
                FROM vin_powertrain_rule) AS lookups (table_name, size, broken)
