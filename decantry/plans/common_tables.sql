-- Named subqueries that the statements beside the jobs build on, in DuckDB's dialect.
-- They state the rules in the plainest way, with no regard for scale.
WITH
clean_vehicles AS (
    SELECT DISTINCT isn, year_built,
           nullif(trim(COLUMNS(* EXCLUDE (isn, year_built)), ' '), '')
    FROM flat_vehicles
),
clean_fines AS (
    SELECT DISTINCT isn, amount, nullif(trim(COLUMNS(* EXCLUDE (isn, amount)), ' '), '')
    FROM flat_fines
),
clean_offences AS (
    SELECT DISTINCT parent_key, occurrence_index,
           nullif(trim(offence_code, ' '), '') AS offence_code
    FROM flat_offences
),
clean_payments AS (
    SELECT DISTINCT parent_key, occurrence_index, paid_amount,
           nullif(trim(paid_yyyymmdd, ' '), '') AS paid_yyyymmdd,
           nullif(trim(payment_method, ' '), '') AS payment_method
    FROM flat_payments
),
real_days AS (
    SELECT day_text, try_strptime(day_text, '%Y%m%d')::DATE AS day
    FROM (SELECT offence_yyyymmdd FROM clean_fines
          UNION SELECT paid_yyyymmdd FROM clean_payments) AS texts (day_text)
    WHERE regexp_full_match(day_text, '[0-9]{8}') AND day_text >= '0001' AND day IS NOT NULL
),
ranked AS (
    SELECT * REPLACE (left(vin, 17) AS vin), vin AS full_vin,
           row_number() OVER (PARTITION BY left(vin, 17) ORDER BY vin, isn) AS place
    FROM clean_vehicles
    WHERE length(vin) >= 17
),
first_rows AS (
    SELECT *, regexp_replace(upper(replace(coalesce(fuel_desc, ''), 'ß', 'SS')), '[^A-Z]', '', 'g')
              AS letters
    FROM ranked
    WHERE place = 1
),
rule_matches AS (
    SELECT vin, rule_id, powertrain_code AS rule_code,
           row_number() OVER (PARTITION BY vin ORDER BY priority, rule_id) = 1 AS wins
    FROM first_rows JOIN vin_powertrain_rule ON vin LIKE vin_pattern
),
vehicles AS (
    SELECT first_rows.*, rule_id, rule_code,
           row_number() OVER (ORDER BY first_rows.vin) AS vehicle_id,
           coalesce(type_code, 'UN') AS vehicle_type_code,
           CASE WHEN regexp_matches(letters, 'PLUG|PHEV') THEN 'PHEV'
                WHEN regexp_matches(letters, 'HYB|HEV') THEN 'HEV'
                WHEN regexp_matches(letters, 'ELEC|BATTERY|^EV$') THEN 'EV'
                WHEN regexp_matches(letters, 'PETROL|GASOLINE|BENZIN') THEN 'PETROL'
           END AS text_class,
           coalesce(rule_code, text_class, 'UN') AS powertrain_code,
           CASE WHEN rule_code <> text_class THEN 'VIN_RULE_CONFLICT'
                WHEN rule_code IS NOT NULL THEN 'VIN_RULE'
                WHEN text_class IS NOT NULL THEN 'FUEL_DESC' ELSE 'UNKNOWN'
           END AS powertrain_source
    FROM first_rows
    LEFT JOIN rule_matches ON rule_matches.vin = first_rows.vin AND wins
    LEFT JOIN vehicle_type_map ON source_type = veh_type
),
plate_holders AS (
    SELECT plate_no, min(vin) AS vin FROM ranked WHERE place <= 3 GROUP BY plate_no
),
fines AS (
    SELECT clean_fines.* EXCLUDE (status), vin, day AS offence_date, status AS status_code,
           coalesce(description, 'Unknown') AS status, row_number() OVER (ORDER BY isn) AS fine_id
    FROM clean_fines
    LEFT JOIN plate_holders USING (plate_no)
    LEFT JOIN real_days ON day_text = offence_yyyymmdd
    LEFT JOIN code_lookup ON domain = 'FINE_STATUS' AND code = clean_fines.status
    WHERE fine_no IS NOT NULL
),
offences AS (
    SELECT fine_id, isn AS fine_isn, occurrence_index AS seq_no, offence_code,
           coalesce(description, 'Unknown') AS offence_desc
    FROM clean_offences
    JOIN fines ON isn = parent_key
    LEFT JOIN code_lookup ON domain = 'OFFENCE' AND code = offence_code
    WHERE offence_code IS NOT NULL
),
payments AS (
    SELECT fine_id, isn AS fine_isn, occurrence_index AS seq_no, day AS paid_date, paid_amount,
           payment_method AS method_code, coalesce(description, 'Unknown') AS method
    FROM clean_payments
    JOIN fines ON isn = parent_key
    LEFT JOIN real_days ON day_text = paid_yyyymmdd
    LEFT JOIN code_lookup ON domain = 'PAY_METHOD' AND code = payment_method
),
balances AS (
    SELECT fines.*, coalesce(parts, 0) AS payments, total AS known_paid,
           coalesce(total, 0)::DECIMAL(18, 2) AS paid,
           (amount - coalesce(total, 0))::DECIMAL(18, 2) AS outstanding
    FROM fines
    LEFT JOIN (SELECT fine_id, count(*) AS parts, sum(paid_amount) AS total
               FROM payments GROUP BY fine_id) USING (fine_id)
),
rejects AS (
    SELECT row_number() OVER (ORDER BY source_file, source_isn) AS reject_id, *
    FROM (SELECT 'vehicles.csv', isn, 'more than 3 plates registered on one VIN',
                 format('plate {} (VIN {}, would have been plate {})',
                        coalesce(plate_no, 'null'), full_vin, place)
          FROM ranked WHERE place > 3
          UNION ALL
          SELECT 'traffic_fines.csv', isn, 'plate matches no registered vehicle',
                 format('fine {} on plate {}', fine_no, coalesce(plate_no, 'null'))
          FROM fines WHERE vin IS NULL) AS both_kinds (source_file, source_isn, reason, detail)
),
load_figures (check_no, label, figure) AS (
    VALUES
    (1, 'one vehicle per VIN', (SELECT count(*) FROM vehicles)),
    (2, 'plates within the limit', (SELECT count(*) FROM ranked WHERE place <= 3)),
    (3, 'vehicle rows loaded or rejected', (SELECT count(*) FROM ranked)),
    (4, 'vehicles with a standard type',
        (SELECT count(*) FROM vehicles WHERE vehicle_type_code <> 'UN')),
    (5, 'vehicles with a powertrain', (SELECT count(powertrain_code) FROM vehicles)),
    (6, 'powertrains taken from the VIN', (SELECT count(rule_id) FROM vehicles)),
    (7, 'fines', (SELECT count(*) FROM fines)),
    (8, 'offences', (SELECT count(*) FROM offences)),
    (9, 'payments', (SELECT count(*) FROM payments)),
    (10, 'fines with a vehicle', (SELECT count(vin) FROM fines)),
    (11, 'rejects', (SELECT count(*) FROM rejects))
),
last_corrections AS (
    SELECT DISTINCT ON (isn) * FROM vehicle_corrections
    ORDER BY isn, changed_at DESC, correction_id DESC
),
corrected AS (
    SELECT DISTINCT *, NULL::BIGINT AS correction_id
    FROM flat_vehicles ANTI JOIN last_corrections USING (isn)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, change_kind) FROM last_corrections WHERE change_kind <> 'DELETE'
),
corrected_ranked AS (
    SELECT isn, left(trim(vin, ' '), 17) AS vin, nullif(trim(plate_no, ' '), '') AS plate_no,
           row_number() OVER (PARTITION BY left(trim(vin, ' '), 17)
                              ORDER BY trim(corrected.vin, ' '), isn) AS place
    FROM corrected
    WHERE length(trim(corrected.vin, ' ')) >= 17
),
expected_files (file_name, header) AS (
    VALUES ('vehicles.csv',
            'isn,plate_no,personnel_id,make,model,color,year_built,vin,veh_type,fuel_desc'),
           ('traffic_fines.csv',
            'isn,fine_no,plate_no,offence_yyyymmdd,location,amount,status,offender_national_id'),
           ('traffic_fine_offences.csv', 'parent_key,occurrence_index,offence_code'),
           ('traffic_fine_payments.csv',
            'parent_key,occurrence_index,paid_yyyymmdd,paid_amount,payment_method')
),
delivered AS (
    SELECT *,
           max(content) FILTER (line_no = 1) OVER (PARTITION BY delivery_id, file_name) AS header,
           CASE WHEN regexp_full_match(',' || content, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN [
               nullif(trim(if(raw[2] = '"', replace(raw[3:-2], '""', '"'), raw[2:]), ' '), '')
               FOR raw IN regexp_extract_all(',' || content, ',("([^"]|"")*"|[^",]*)')]
           END AS fields
    FROM (SELECT DISTINCT * FROM delivery_lines)
),
manifests AS (
    SELECT delivery_id, counts
    FROM (SELECT delivery_id, if(json_valid(content), content, 'null') -> '$.files' AS counts
          FROM delivered WHERE file_name = 'manifest.json' AND line_no = 1)
    WHERE json_type(counts) = 'OBJECT'
      AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(counts, '$.*'))
),
file_counts AS (
    SELECT delivery_id, file_name, (counts ->> ('/' || file_name))::BIGINT AS reported, actual,
           coalesce(found_header = header, false) AS header_ok,
           CASE WHEN counts IS NULL THEN 'NO_MANIFEST' WHEN actual IS NULL THEN 'FILE_MISSING'
                WHEN reported IS NULL THEN 'NOT_LISTED' WHEN reported <> actual THEN 'MISMATCH'
                ELSE 'OK'
           END AS status
    FROM (SELECT delivery_id, unnest((SELECT list(expected_files) FROM expected_files),
                                     recursive := true)
          FROM delivered GROUP BY delivery_id)
    LEFT JOIN manifests USING (delivery_id)
    LEFT JOIN (SELECT delivery_id, file_name, count(*) FILTER (line_no > 1) AS actual,
                      any_value(header) AS found_header
               FROM delivered GROUP BY ALL) USING (delivery_id, file_name)
),
file_records AS (
    SELECT delivered.*, string_split(delivered.header, ',') AS names,
           delivered.header = expected_files.header AS is_current,
           [name FOR name, place IN names IF CASE
               WHEN name IN ('amount', 'paid_amount')
                   THEN NOT regexp_full_match(fields[place], '-?[0-9]{1,7}(\.[0-9]{1,2})?')
               WHEN name NOT IN ('isn', 'parent_key', 'occurrence_index', 'year_built') THEN false
               WHEN fields[place] IS NULL THEN name <> 'year_built'
               WHEN NOT regexp_full_match(fields[place], '-?[0-9]+') THEN true
               WHEN name IN ('isn', 'parent_key') THEN try_cast(fields[place] AS BIGINT) IS NULL
               ELSE try_cast(fields[place] AS INTEGER) IS NULL END][1] AS bad_column,
           CASE WHEN coalesce(content, '') = '' THEN 'EMPTY' WHEN fields IS NULL THEN 'QUOTING'
                WHEN len(fields) <> len(names) THEN 'FIELD_COUNT'
                WHEN bad_column IS NOT NULL THEN 'BAD_NUMBER'
           END AS problem
    FROM delivered JOIN expected_files USING (file_name)
    WHERE line_no > 1 AND starts_with(expected_files.header || ',', delivered.header || ',')
)
