SELECT vin, if(count(*) > 3, 'TOO_MANY', 'NO_PLATE') AS violation, count(*) AS row_count,
       count(plate_no) AS named_plates, count(*) FILTER (place > 3) AS surplus_rows
FROM ranked
GROUP BY vin
HAVING count(*) > 3 OR count(plate_no) = 0
