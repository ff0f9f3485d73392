SELECT table_name, source_isn, occurrence_index, date_text,
       CASE WHEN date_text IN ('00000000', '99999999') THEN 'PLACEHOLDER'
            WHEN year(year_first) BETWEEN 1950 AND 2099 THEN 'SEPARATORS'
            WHEN year(day_first) BETWEEN 1950 AND 2099 THEN 'DAY_FIRST'
            WHEN length(digits) < 8 THEN 'INCOMPLETE' ELSE 'NO_SUCH_DAY' END AS flaw,
       CASE flaw WHEN 'SEPARATORS' THEN year_first WHEN 'DAY_FIRST' THEN day_first END
           AS suggested_date
FROM (SELECT *, regexp_replace(date_text, '[-./ ]', '', 'g') AS digits,
             if(regexp_full_match(digits, '[0-9]{8}'), digits, NULL) AS eight,
             try_strptime(eight, '%Y%m%d')::DATE AS year_first,
             try_strptime(eight, '%d%m%Y')::DATE AS day_first
      FROM (SELECT 'flat_fines', isn, 0, offence_yyyymmdd FROM clean_fines
            UNION ALL
            SELECT 'flat_payments', parent_key, occurrence_index, paid_yyyymmdd FROM clean_payments
           ) AS dates (table_name, source_isn, occurrence_index, date_text)
      ANTI JOIN real_days ON day_text = date_text
      WHERE date_text IS NOT NULL)
