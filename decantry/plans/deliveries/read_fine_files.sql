SELECT delivery_id, line_no, fields[1]::BIGINT AS isn, fields[2] AS fine_no, fields[3] AS plate_no,
       fields[4] AS offence_yyyymmdd, fields[5] AS location, fields[6]::DECIMAL(9, 2) AS amount,
       fields[7] AS status, fields[8] AS offender_national_id
FROM file_records
WHERE file_name = 'traffic_fines.csv' AND is_current AND problem IS NULL
