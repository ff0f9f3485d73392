SELECT (row_number() OVER (ORDER BY sum(outstanding) DESC, personnel_id))::INTEGER AS place,
       personnel_id AS owner_national_id, sum(outstanding)::DECIMAL(18, 2) AS owed,
       count(*) AS fines, count(DISTINCT vin) AS vehicles
FROM balances JOIN (SELECT vin, personnel_id FROM vehicles) USING (vin)
WHERE outstanding > 0 AND personnel_id IS NOT NULL
GROUP BY personnel_id
QUALIFY place <= 100
