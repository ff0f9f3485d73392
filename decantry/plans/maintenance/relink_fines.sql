SELECT isn AS source_isn, plate_no, vin AS old_vin, new_vin,
       CASE WHEN vin IS NULL THEN 'RESOLVED' WHEN new_vin IS NULL THEN 'ORPHANED' ELSE 'MOVED' END
           AS change_type
FROM fines
LEFT JOIN (SELECT plate_no, min(vin) AS new_vin FROM corrected_ranked WHERE place <= 3 GROUP BY ALL)
    USING (plate_no)
WHERE vin IS DISTINCT FROM new_vin
