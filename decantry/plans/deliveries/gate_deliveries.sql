SELECT *, files_found = 4 AND headers_ok = 4 AND counts_reported = 4 AND first_has_vin
          AND fine_records > 0 AS passed
FROM (SELECT delivery_id, count(actual)::INTEGER AS files_found,
             sum(header_ok::INTEGER)::INTEGER AS headers_ok,
             count(reported)::INTEGER AS counts_reported,
             delivery_id IN (SELECT delivery_id FROM delivered
                             WHERE file_name = 'vehicles.csv' AND line_no = 2
                               AND fields[8] IS NOT NULL) AS first_has_vin,
             coalesce(max(actual) FILTER (file_name = 'traffic_fines.csv'), 0) AS fine_records
      FROM file_counts
      GROUP BY delivery_id)
