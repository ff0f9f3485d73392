SELECT vin, max(isn) FILTER (place = 1) AS source_isn, max(plate_no) FILTER (place = 1) AS plate_1,
       max(plate_no) FILTER (place = 2) AS plate_2, max(plate_no) FILTER (place = 3) AS plate_3,
       count(*) AS row_count, count(*) FILTER (place > 3) AS surplus_rows
FROM ranked
GROUP BY vin
