SELECT fine_id, isn AS source_isn, fine_no, vehicle_id, vin, plate_no, offence_date, location,
       amount, status_code, status, offender_national_id
FROM fines LEFT JOIN (SELECT vin, vehicle_id FROM vehicles) USING (vin)
