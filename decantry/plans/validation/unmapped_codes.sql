SELECT code_domain, code, count(*) AS row_count, min(key) AS first_key
FROM (SELECT 'VEHICLE_TYPE', veh_type, isn FROM clean_vehicles
      UNION ALL SELECT 'FINE_STATUS', status, isn FROM clean_fines
      UNION ALL SELECT 'OFFENCE', offence_code, parent_key FROM clean_offences
      UNION ALL SELECT 'PAY_METHOD', payment_method, parent_key FROM clean_payments
     ) AS used (code_domain, code, key)
ANTI JOIN (SELECT domain, code FROM code_lookup WHERE domain <> 'VEHICLE_TYPE'
           UNION ALL SELECT 'VEHICLE_TYPE', source_type FROM vehicle_type_map
          ) AS known (code_domain, code) USING (code_domain, code)
GROUP BY ALL
