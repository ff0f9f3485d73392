SELECT *, count(*) AS child_rows
FROM (SELECT 'flat_offences', 'parent_key', parent_key::VARCHAR
      FROM clean_offences ANTI JOIN flat_fines ON isn = parent_key
      UNION ALL
      SELECT 'flat_payments', 'parent_key', parent_key::VARCHAR
      FROM clean_payments ANTI JOIN flat_fines ON isn = parent_key
      UNION ALL
      SELECT 'vehicle_type_map', 'type_code', type_code
      FROM vehicle_type_map ANTI JOIN vehicle_type USING (type_code)
      UNION ALL
      SELECT 'vin_powertrain_rule', 'powertrain_code', powertrain_code
      FROM vin_powertrain_rule
      ANTI JOIN code_lookup ON domain = 'POWERTRAIN' AND code = powertrain_code
     ) AS orphans (table_name, column_name, missing_value)
GROUP BY ALL
