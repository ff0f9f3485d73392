SELECT vin, make, fuel_desc AS legacy_text, rule_id, powertrain_code, text_class
FROM vehicles
WHERE powertrain_source = 'VIN_RULE_CONFLICT'
