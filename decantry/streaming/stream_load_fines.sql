SELECT isn AS source_isn, fine_no, plate_no, vin, offence_date, amount, status,
       (vin IS NULL)::BIGINT AS reject_rows
FROM fines
