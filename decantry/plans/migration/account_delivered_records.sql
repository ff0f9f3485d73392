, accepted AS (
    SELECT delivery_id FROM file_counts GROUP BY delivery_id
    HAVING bool_and(status = 'OK' AND header_ok)
       AND bool_or(file_name = 'traffic_fines.csv' AND actual > 0)
    INTERSECT
    SELECT delivery_id FROM delivered
    WHERE file_name = 'vehicles.csv' AND line_no = 2 AND fields[8] IS NOT NULL
),
typed AS (
    SELECT delivery_id, file_name, line_no,
           [CASE WHEN name IN ('amount', 'paid_amount') THEN fields[place]::DECIMAL(9, 2)::VARCHAR
                 WHEN name IN ('isn', 'parent_key', 'occurrence_index', 'year_built')
                 THEN fields[place]::BIGINT::VARCHAR ELSE fields[place] END
            FOR name, place IN names] AS cells,
           cells[:if(names[1] = 'isn', 1, 2)] AS record_key
    FROM file_records SEMI JOIN accepted USING (delivery_id)
    WHERE problem IS NULL
),
contested AS (
    SELECT *, row_number() OVER latest = 1 AS wins, first(cells) OVER latest AS winning_cells
    FROM typed
    WINDOW latest AS (PARTITION BY file_name, record_key ORDER BY delivery_id DESC, line_no DESC)
),
numbered_fines AS (
    SELECT cells[1] FROM contested
    WHERE wins AND file_name = 'traffic_fines.csv' AND cells[2] IS NOT NULL
),
fates AS (
    SELECT delivery_id, file_name,
           CASE WHEN delivery_id NOT IN (FROM accepted) THEN 'REFUSED'
                WHEN cells IS NULL THEN 'MALFORMED'
                WHEN NOT wins THEN if(cells IS DISTINCT FROM winning_cells, 'SUPERSEDED', 'COPY')
                WHEN file_name = 'vehicles.csv' THEN CASE
                    WHEN coalesce(length(cells[8]), 0) < 17 THEN 'HELD'
                    WHEN row_number() OVER (PARTITION BY file_name, wins, left(cells[8], 17)
                                            ORDER BY cells[8], cells[1]::BIGINT) > 3 THEN 'SURPLUS'
                    ELSE 'LOADED' END
                WHEN cells[1] NOT IN (FROM numbered_fines) THEN 'HELD'
                WHEN file_name = 'traffic_fine_offences.csv' AND cells[3] IS NULL THEN 'HELD'
                ELSE 'LOADED'
           END AS fate,
           CASE WHEN cells IS NULL THEN NULL
                WHEN file_name = 'traffic_fines.csv' THEN coalesce(cells[6], '0')
                WHEN file_name = 'traffic_fine_payments.csv' THEN coalesce(cells[4], '0')
           END::DECIMAL(9, 2) AS amount
    FROM (FROM delivered SEMI JOIN expected_files USING (file_name) WHERE line_no > 1)
    LEFT JOIN contested USING (delivery_id, file_name, line_no)
)
SELECT delivery_id, file_name, fate, count(*) AS records,
       sum(amount)::DECIMAL(18, 2) AS amount_total
FROM fates GROUP BY ALL
