SELECT isn, nullif(text[1:3], '') AS maker, nullif(text[4:9], '') AS descriptor,
       nullif(text[10:17], '') AS serial, nullif(text[18:25], '') AS suffix,
       coalesce(length(text) >= 17, false) AS complete
FROM (SELECT isn, trim(vin, ' ') AS text FROM source_vehicles)
