SELECT isn, fuel_desc,
       regexp_replace(upper(replace(coalesce(fuel_desc, ''), 'ß', 'SS')), '[^A-Z]', '', 'g')
           AS letters,
       CASE WHEN regexp_matches(letters, 'PLUG|PHEV') THEN 'PHEV'
            WHEN regexp_matches(letters, 'HYB|HEV') THEN 'HEV'
            WHEN regexp_matches(letters, 'ELEC|BATTERY|^EV$') THEN 'EV'
            WHEN regexp_matches(letters, 'PETROL|GASOLINE|BENZIN') THEN 'PETROL'
       END AS text_class,
       text_class IS NOT NULL AS recognised
FROM source_vehicles
