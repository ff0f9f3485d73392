SELECT vin_powertrain_rule.*, coalesce(hits, 0) AS matched, coalesce(won, 0) AS decided,
       coalesce(disputed, 0) AS conflicts,
       CASE WHEN hits IS NULL THEN 'DEAD' WHEN won = 0 THEN 'SHADOWED' ELSE 'ACTIVE' END AS state
FROM vin_powertrain_rule
LEFT JOIN (SELECT rule_matches.rule_id, count(*) AS hits, count(*) FILTER (wins) AS won,
                  count(*) FILTER (wins AND powertrain_source = 'VIN_RULE_CONFLICT') AS disputed
           FROM rule_matches JOIN vehicles USING (vin) GROUP BY ALL) USING (rule_id)
