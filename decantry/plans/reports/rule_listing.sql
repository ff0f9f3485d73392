SELECT row_number() OVER (ORDER BY rule_id) AS list_no, * EXCLUDE (priority)
FROM vin_powertrain_rule
