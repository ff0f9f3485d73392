SELECT *
FROM (SELECT 'offence_code' AS list_name, isn AS parent_key,
             generate_subscripts(offence_code, 1)::INTEGER AS occurrence_index,
             len(offence_code)::INTEGER AS list_length, unnest(offence_code) AS code,
             NULL::INTEGER AS pay_date, NULL::DECIMAL(9, 2) AS pay_amt
      FROM source_fines
      UNION ALL
      SELECT 'payment', isn, generate_subscripts(payment, 1)::INTEGER, len(payment)::INTEGER,
             unnest(payment).pay_meth, unnest(payment).pay_date, unnest(payment).pay_amt
      FROM source_fines)
WHERE occurrence_index > 10
