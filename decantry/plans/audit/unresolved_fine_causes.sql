SELECT plate_no,
       CASE WHEN plate_no IS NULL THEN 'NO_PLATE'
            WHEN plate_no IN (SELECT plate_no FROM ranked) THEN 'SURPLUS_PLATE'
            WHEN plate_no IN (SELECT plate_no FROM clean_vehicles) THEN 'HELD_VEHICLE'
            ELSE 'NEVER_REGISTERED' END AS cause,
       count(*) AS fines, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_total,
       min(isn) AS first_isn
FROM fines
WHERE vin IS NULL
GROUP BY plate_no
