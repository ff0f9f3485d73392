SELECT file_name, records::BIGINT AS reported, records::BIGINT AS records_in_file
FROM (SELECT 'vehicles.csv', count(*) FROM source_vehicles
      UNION ALL SELECT 'traffic_fines.csv', count(*) FROM source_fines
      UNION ALL SELECT 'traffic_fine_offences.csv', coalesce(sum(len(offence_code)), 0)
                FROM source_fines
      UNION ALL SELECT 'traffic_fine_payments.csv', coalesce(sum(len(payment)), 0)
                FROM source_fines) AS files (file_name, records)
