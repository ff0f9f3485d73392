SELECT vin, rule_id, text_class, powertrain_code, powertrain_source FROM vehicles
