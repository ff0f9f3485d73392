SELECT isn, plate_no,
       CASE WHEN place = 1 THEN 'VEHICLE' WHEN place <= 3 THEN 'EXTRA_PLATE' ELSE 'SURPLUS' END
           AS fate,
       vin AS base_vin, place AS row_rank, count(*) OVER (PARTITION BY vin) AS group_rows,
       first(isn) OVER (PARTITION BY vin ORDER BY place) AS survivor_isn
FROM ranked
UNION ALL BY NAME
SELECT isn, plate_no, 'HELD' AS fate FROM clean_vehicles ANTI JOIN ranked USING (isn)
