SELECT DISTINCT isn, fine_no, amount, coalesce(codes, []) AS offence_codes,
       coalesce(parts, []) AS payments
FROM flat_fines
LEFT JOIN (SELECT parent_key AS isn, list(offence_code ORDER BY occurrence_index) AS codes
           FROM (SELECT DISTINCT * FROM flat_offences) GROUP BY ALL) USING (isn)
LEFT JOIN (SELECT parent_key AS isn,
                  list(struct_pack(paid_yyyymmdd, paid_amount, payment_method)
                       ORDER BY occurrence_index) AS parts
           FROM (SELECT DISTINCT * FROM flat_payments) GROUP BY ALL) USING (isn)
