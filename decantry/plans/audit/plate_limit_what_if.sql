SELECT plate_limit::INTEGER AS plate_limit,
       (SELECT count(*) FROM ranked WHERE place <= plate_limit) AS plates_loaded,
       (SELECT count(*) FROM ranked WHERE place > plate_limit) AS plates_rejected,
       (SELECT count(DISTINCT vin) FROM ranked WHERE place > plate_limit) AS vehicles_over_limit,
       resolved AS fines_resolved, (SELECT count(*) FROM fines) - resolved AS fines_unresolved
FROM (SELECT plate_limit,
             (SELECT count(DISTINCT fine_id) FROM fines JOIN ranked USING (plate_no)
              WHERE place <= plate_limit) AS resolved
      FROM range(1, 7) AS limits (plate_limit))
