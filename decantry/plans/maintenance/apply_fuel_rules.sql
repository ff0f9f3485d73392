SELECT vin, fuel_desc AS source_fuel_desc, powertrain_code AS old_code,
       powertrain_source AS old_source, coalesce(rule_code, new_class, 'UN') AS new_code,
       CASE WHEN rule_code <> new_class THEN 'VIN_RULE_CONFLICT'
            WHEN rule_code IS NOT NULL THEN 'VIN_RULE'
            WHEN new_class IS NOT NULL THEN 'FUEL_DESC' ELSE 'UNKNOWN'
       END AS new_source
FROM (SELECT *, CASE WHEN regexp_matches(letters, 'RECHARG|RANGEEXTENDER') THEN 'PHEV'
                     WHEN contains(letters, 'PETROLELECTRIC') THEN 'HEV'
                     WHEN text_class IS NOT NULL THEN text_class
                     WHEN contains(letters, 'SELFCHARGING') THEN 'HEV'
                     WHEN letters = 'BEV' THEN 'EV'
                     WHEN regexp_matches(letters, 'ESSENCE|GASOLINA|UNLEADED') THEN 'PETROL'
                END AS new_class
      FROM vehicles)
