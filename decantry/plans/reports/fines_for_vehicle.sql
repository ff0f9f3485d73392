SELECT isn AS source_isn, vin, fine_no, plate_no, offence_date::VARCHAR AS offence_date, amount,
       status
FROM fines
WHERE vin = (SELECT vin FROM fines WHERE vin IS NOT NULL
             GROUP BY vin ORDER BY count(*) DESC, vin LIMIT 1)
