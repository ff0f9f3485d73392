SELECT code AS powertrain_code, count(*) FILTER (was = code) AS before_count,
       count(*) FILTER (now = code) AS after_count, after_count - before_count AS shift,
       count(*) FILTER (now <> code) AS moved_out, count(*) FILTER (was <> code) AS moved_in
FROM (SELECT *, unnest(list_distinct([was, now])) AS code
      FROM (SELECT powertrain_code AS was,
                   if(rule_id IS NULL AND regexp_matches(letters, 'HYB|HEV'), 'HEV', was) AS now
            FROM vehicles))
GROUP BY code
