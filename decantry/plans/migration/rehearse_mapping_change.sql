, relinked AS (
    SELECT isn, vin AS old_vin, new_vin
    FROM fines
    JOIN (SELECT plate_no, min(vin) AS new_vin FROM ranked WHERE place <= 4 GROUP BY plate_no)
         USING (plate_no)
    WHERE vin IS DISTINCT FROM new_vin
)
SELECT 'traffic_fine' AS table_name, isn::VARCHAR AS row_key, 'vin' AS column_name,
       'CHANGED' AS change_type, old_vin AS old_value, new_vin AS new_value
FROM relinked
UNION ALL
SELECT 'migration_reject', 'traffic_fines.csv:' || isn, '*', 'REMOVED', NULL, NULL
FROM relinked WHERE old_vin IS NULL
UNION ALL
SELECT 'vehicle_plate', vin || ':4', '*', 'ADDED', NULL, NULL FROM ranked WHERE place = 4
UNION ALL
SELECT 'migration_reject', 'vehicles.csv:' || isn, '*', 'REMOVED', NULL, NULL
FROM ranked WHERE place = 4
UNION ALL
SELECT 'migration_reject', 'vehicles.csv:' || isn, 'reason', 'CHANGED',
       'more than 3 plates registered on one VIN', 'more than 4 plates registered on one VIN'
FROM ranked WHERE place > 4
UNION ALL
SELECT 'traffic_fine_offence', fine_isn || ':' || seq_no, 'offence_desc', 'CHANGED', offence_desc,
       'Speed not measured'
FROM offences WHERE offence_code = 'V999' AND offence_desc <> 'Speed not measured'
UNION ALL
SELECT 'traffic_fine_payment', fine_isn || ':' || seq_no, 'method', 'CHANGED', method, 'Money order'
FROM payments WHERE method_code = 'PO' AND method <> 'Money order'
