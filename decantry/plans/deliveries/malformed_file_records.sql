SELECT delivery_id, file_name, line_no, problem,
       CASE problem WHEN 'BAD_NUMBER' THEN bad_column END AS column_name, content
FROM file_records
WHERE is_current AND problem IS NOT NULL
