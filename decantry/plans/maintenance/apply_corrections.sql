SELECT * EXCLUDE (correction_id),
       CASE WHEN correction_id IS NULL THEN 'KEPT'
            WHEN isn IN (SELECT isn FROM flat_vehicles) THEN 'UPDATED' ELSE 'ADDED' END AS origin
FROM corrected
