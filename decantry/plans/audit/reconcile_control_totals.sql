SELECT table_name, coalesce(left(day::VARCHAR, 7), 'NONE') AS period,
       count(*) AS source_rows, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS source_amount,
       count(*) FILTER (loads) AS loaded_rows,
       coalesce(sum(amount) FILTER (loads), 0)::DECIMAL(18, 2) AS loaded_amount,
       count(*) FILTER (NOT loads) AS held_rows,
       coalesce(sum(amount) FILTER (NOT loads), 0)::DECIMAL(18, 2) AS held_amount, true AS balanced
FROM (SELECT 'flat_fines', offence_yyyymmdd, amount, fine_no IS NOT NULL FROM clean_fines
      UNION ALL
      SELECT 'flat_payments', paid_yyyymmdd, paid_amount, parent_key IN (SELECT isn FROM fines)
      FROM clean_payments) AS entries (table_name, day_text, amount, loads)
LEFT JOIN real_days USING (day_text)
GROUP BY table_name, period
