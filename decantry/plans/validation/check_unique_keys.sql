SELECT table_name, key_name, key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM (SELECT 'flat_vehicles', unnest(['isn', 'plate_no']),
             unnest([isn::VARCHAR, trim(plate_no, ' ')]), to_json(flat_vehicles)
      FROM flat_vehicles
      UNION ALL
      SELECT 'flat_fines', unnest(['isn', 'fine_no']), unnest([isn::VARCHAR, trim(fine_no, ' ')]),
             to_json(flat_fines)
      FROM flat_fines
      UNION ALL
      SELECT 'flat_offences', 'occurrence', parent_key || ':' || occurrence_index,
             to_json(flat_offences)
      FROM flat_offences
      UNION ALL
      SELECT 'flat_payments', 'occurrence', parent_key || ':' || occurrence_index,
             to_json(flat_payments)
      FROM flat_payments) AS keyed (table_name, key_name, key_value, whole_row)
WHERE key_value <> ''
GROUP BY ALL
HAVING count(*) > 1
