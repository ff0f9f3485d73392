SELECT table_name, parent_key, len(places) AS row_count, list_min(places) AS lowest_index,
       list_max(places) AS highest_index,
       [n FOR n IN range(1, len(places) + 2) IF NOT list_contains(places, n)][1]::INTEGER
           AS first_missing
FROM (SELECT 'flat_offences', parent_key, list(occurrence_index) FROM clean_offences GROUP BY ALL
      UNION ALL
      SELECT 'flat_payments', parent_key, list(occurrence_index) FROM clean_payments GROUP BY ALL
     ) AS lists (table_name, parent_key, places)
WHERE list_sort(places) <> range(1, len(places) + 1)
