SELECT vin, first(make ORDER BY place) AS make, first(model ORDER BY place) AS model,
       count(*)::INTEGER AS plate_count,
       string_agg(concat(place, ':', plate_no), '  ' ORDER BY place) AS plates
FROM ranked
WHERE place <= 3
GROUP BY vin
HAVING count(*) > 1
