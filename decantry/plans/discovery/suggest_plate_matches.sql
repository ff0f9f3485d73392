SELECT plate_no, min(loaded) AS suggested_plate, distance::INTEGER AS distance,
       count(*) AS candidates, fined AS fines
FROM (SELECT *, levenshtein(misread, registered) AS distance
      FROM (SELECT plate_no, upper(regexp_replace(plate_no, '[^A-Za-z0-9]', '', 'g')) AS misread,
                   count(*) AS fined
            FROM fines ANTI JOIN clean_vehicles USING (plate_no) GROUP BY plate_no)
      JOIN (SELECT plate_no AS loaded,
                   upper(regexp_replace(plate_no, '[^A-Za-z0-9]', '', 'g')) AS registered
            FROM plate_holders) ON levenshtein(misread, registered) <= 1
      WHERE misread <> '' AND registered <> ''
      QUALIFY distance = min(distance) OVER (PARTITION BY plate_no))
GROUP BY plate_no, distance, fined
