SELECT table_name, source_isn, coalesce(place, 0) AS occurrence_index, column_name, max_width,
       length(text)::INTEGER AS char_count, strlen(text)::INTEGER AS byte_count
FROM (SELECT 'flat_vehicles' AS table_name, isn AS source_isn, plate_no, personnel_id, make, model,
             color, ltrim(year_built::VARCHAR, '-') AS year_built, veh_type, fuel_desc
      FROM clean_vehicles
      UNION ALL BY NAME
      SELECT 'flat_fines' AS table_name, isn AS source_isn, fine_no, plate_no, location, status,
             offender_national_id
      FROM clean_fines
      UNION ALL BY NAME
      SELECT 'flat_offences' AS table_name, parent_key AS source_isn, occurrence_index AS place,
             ltrim(occurrence_index::VARCHAR, '-') AS occurrence_index, offence_code
      FROM clean_offences
      UNION ALL BY NAME
      SELECT 'flat_payments' AS table_name, parent_key AS source_isn, occurrence_index AS place,
             ltrim(occurrence_index::VARCHAR, '-') AS occurrence_index, payment_method
      FROM clean_payments)
UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, source_isn, place))))
JOIN (VALUES ('plate_no', 15), ('personnel_id', 8), ('make', 30), ('model', 30), ('color', 15),
             ('year_built', 4), ('veh_type', 8), ('fuel_desc', 20), ('fine_no', 10),
             ('location', 30), ('status', 1), ('offender_national_id', 8), ('occurrence_index', 3),
             ('offence_code', 4), ('payment_method', 2)) AS widths (column_name, max_width)
    USING (column_name)
WHERE strlen(text) > max_width
