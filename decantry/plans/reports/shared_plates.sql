SELECT plate_no, count(DISTINCT vin) AS vehicles, min(vin) AS credited_vin,
       coalesce(fined, 0) AS fines, coalesce(total, 0)::DECIMAL(18, 2) AS amount_total
FROM ranked
LEFT JOIN (SELECT plate_no, count(*) AS fined, sum(amount) AS total FROM fines GROUP BY ALL)
    USING (plate_no)
WHERE place <= 3 AND plate_no IS NOT NULL
GROUP BY plate_no, fined, total
HAVING count(DISTINCT vin) > 1
