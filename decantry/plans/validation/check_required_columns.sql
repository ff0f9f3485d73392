-- The outer joins give an empty table one row without a key, so that its columns still show.
SELECT table_name, column_name,
       column_name IN ('isn', 'parent_key', 'occurrence_index', 'vin', 'fine_no', 'offence_code')
           AS required,
       count(key) AS row_count, count(key) FILTER (missing) AS missing_rows,
       min(key) FILTER (missing) AS first_key, required AND missing_rows > 0 AS violated
FROM (SELECT table_name, isn AS key, COLUMNS(clean.*) IS NULL
      FROM (SELECT 'flat_vehicles' AS table_name) LEFT JOIN clean_vehicles AS clean ON true
      UNION ALL BY NAME
      SELECT table_name, isn AS key, COLUMNS(clean.*) IS NULL
      FROM (SELECT 'flat_fines' AS table_name) LEFT JOIN clean_fines AS clean ON true
      UNION ALL BY NAME
      SELECT table_name, parent_key AS key, COLUMNS(clean.*) IS NULL
      FROM (SELECT 'flat_offences' AS table_name) LEFT JOIN clean_offences AS clean ON true
      UNION ALL BY NAME
      SELECT table_name, parent_key AS key, COLUMNS(clean.*) IS NULL
      FROM (SELECT 'flat_payments' AS table_name) LEFT JOIN clean_payments AS clean ON true)
UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key))))
GROUP BY table_name, column_name
