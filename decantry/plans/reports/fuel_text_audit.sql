SELECT coalesce(fuel_desc, '(blank)') AS legacy_text, powertrain_code, count(*) AS vehicles
FROM vehicles
WHERE rule_id IS NULL
GROUP BY ALL
