SELECT isn AS parent_key,
       generate_subscripts(currency_info.maint_cost, 1)::INTEGER AS occurrence_index,
       nullif(trim(currency_info.curr_code, ' '), '') AS curr_code,
       unnest(currency_info.maint_cost) AS maint_cost
FROM source_vehicles
