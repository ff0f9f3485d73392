SELECT isn, column_name, 'CHANGED' AS change_type, old_value, new_value
FROM (FROM (SELECT DISTINCT * REPLACE (year_built::VARCHAR AS year_built) FROM flat_vehicles)
      UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (isn)))))
JOIN (FROM (SELECT * EXCLUDE (correction_id) REPLACE (year_built::VARCHAR AS year_built)
            FROM corrected)
      UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (isn)))))
    USING (isn, column_name)
WHERE old_value IS DISTINCT FROM new_value
UNION SELECT isn, '*', 'ADDED', NULL, NULL FROM corrected ANTI JOIN flat_vehicles USING (isn)
UNION SELECT isn, '*', 'REMOVED', NULL, NULL FROM flat_vehicles ANTI JOIN corrected USING (isn)
