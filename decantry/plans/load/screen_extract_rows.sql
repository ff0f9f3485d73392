SELECT *, problem NOT IN ('BAD_DATE', 'SHARED_FINE_NO') AS held
FROM (SELECT 'flat_vehicles', isn, 0, 'SHORT_VIN' FROM clean_vehicles ANTI JOIN ranked USING (isn)
      UNION ALL SELECT 'flat_fines', isn, 0, 'NO_FINE_NO' FROM clean_fines WHERE fine_no IS NULL
      UNION ALL SELECT 'flat_fines', isn, 0, 'SHARED_FINE_NO' FROM fines
                QUALIFY count(*) OVER (PARTITION BY fine_no) > 1
      UNION ALL SELECT 'flat_fines', isn, 0, 'BAD_DATE'
                FROM clean_fines ANTI JOIN real_days ON day_text = offence_yyyymmdd
                WHERE offence_yyyymmdd IS NOT NULL
      UNION ALL SELECT 'flat_offences', parent_key, occurrence_index, 'NO_PARENT'
                FROM clean_offences ANTI JOIN fines ON isn = parent_key
      UNION ALL SELECT 'flat_offences', parent_key, occurrence_index, 'NO_CODE'
                FROM clean_offences WHERE offence_code IS NULL
      UNION ALL SELECT 'flat_payments', parent_key, occurrence_index, 'NO_PARENT'
                FROM clean_payments ANTI JOIN fines ON isn = parent_key
      UNION ALL SELECT 'flat_payments', parent_key, occurrence_index, 'BAD_DATE'
                FROM clean_payments ANTI JOIN real_days ON day_text = paid_yyyymmdd
                WHERE paid_yyyymmdd IS NOT NULL
     ) AS problems (table_name, source_isn, occurrence_index, problem)
