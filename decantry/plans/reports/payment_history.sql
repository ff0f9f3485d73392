SELECT fine_isn, fine_no, seq_no, paid_date::VARCHAR AS paid, paid_amount, method,
       (sum(coalesce(paid_amount, 0)) OVER (PARTITION BY fine_isn ORDER BY seq_no))::DECIMAL(18, 2)
           AS paid_so_far
FROM payments JOIN fines USING (fine_id)
