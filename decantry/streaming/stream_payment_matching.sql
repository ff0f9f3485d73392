SELECT coalesce(isn, parent_key) AS fine_isn, amount, count(parent_key) AS payments,
       coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS paid,
       CASE WHEN count(isn) = 0 THEN 'NO_FINE' WHEN amount IS NULL THEN 'NO_AMOUNT'
            WHEN paid = amount THEN 'SETTLED' WHEN paid > amount THEN 'OVERPAID'
            ELSE 'OPEN' END AS state
FROM clean_fines FULL JOIN clean_payments ON parent_key = isn
GROUP BY fine_isn, amount
