SELECT condition_name, count(*) FILTER (holds) AS true_rows,
       count(*) FILTER (NOT holds) AS false_rows, count(key) FILTER (holds IS NULL) AS unknown_rows,
       min(key) FILTER (NOT holds) AS first_key, false_rows = 0 AS passed
FROM (SELECT 'PLATE_SEQ', isn, place <= 3 FROM ranked
      UNION ALL SELECT 'FINE_AMOUNT', isn, amount BETWEEN 0 AND 99999.99 FROM clean_fines
      UNION ALL SELECT 'FINE_STATUS', isn, status IN ('I', 'P', 'C', 'A') FROM clean_fines
      UNION ALL SELECT 'PAID_AMOUNT', parent_key, paid_amount BETWEEN 0 AND 99999.99
                FROM clean_payments
      UNION ALL SELECT unnest(['PLATE_SEQ', 'FINE_AMOUNT', 'FINE_STATUS', 'PAID_AMOUNT']),
                       NULL, NULL
     ) AS results (condition_name, key, holds)
GROUP BY condition_name
