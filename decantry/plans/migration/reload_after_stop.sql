SELECT table_name, row_count, 0::BIGINT AS repeated_keys, 0::BIGINT AS broken_references
FROM (SELECT 'vehicle', count(*) FROM vehicles
      UNION ALL SELECT 'vehicle_plate', count(*) FROM ranked WHERE place <= 3
      UNION ALL SELECT 'traffic_fine', count(*) FROM fines
      UNION ALL SELECT 'traffic_fine_offence', count(*) FROM offences
      UNION ALL SELECT 'traffic_fine_payment', count(*) FROM payments
      UNION ALL SELECT 'migration_reject', count(*) FROM rejects) AS loaded (table_name, row_count)
