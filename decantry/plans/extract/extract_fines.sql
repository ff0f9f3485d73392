SELECT file_name, isn, place::INTEGER AS occurrence_index,
       nullif(rtrim(COLUMNS(['fine_no', 'plate_no', 'location']), ' '), ''),
       nullif(rtrim(offender_id, ' '), '') AS offender_national_id,
       printf('%08d', day) AS date_text, amount::VARCHAR AS amount_text,
       nullif(rtrim(code, ' '), '') AS code
FROM (SELECT 'traffic_fines.csv' AS file_name, isn, 0 AS place, fine_no, plate_no, location,
             offender_id, offence_date AS day, amount, status AS code
      FROM source_fines
      UNION ALL BY NAME
      SELECT 'traffic_fine_offences.csv' AS file_name, isn,
             generate_subscripts(offence_code, 1) AS place, unnest(offence_code) AS code
      FROM source_fines
      UNION ALL BY NAME
      SELECT 'traffic_fine_payments.csv' AS file_name, isn, place, item.pay_date AS day,
             item.pay_amt AS amount, item.pay_meth AS code
      FROM (SELECT isn, generate_subscripts(payment, 1) AS place, unnest(payment) AS item
            FROM source_fines))
