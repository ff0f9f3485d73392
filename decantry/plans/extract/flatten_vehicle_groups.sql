SELECT isn, reg_num, chassis_num, personnel_id, car_details.*, year AS year_built,
       class AS use_class, lease_pur,
       CASE WHEN date_acq BETWEEN 10101 AND 99991231
            THEN try_strptime(printf('%08d', date_acq), '%Y%m%d')::DATE END AS acquired_on,
       currency_info.curr_code, coalesce(len(currency_info.maint_cost), 0)::INTEGER AS maint_items,
       vin, veh_type, fuel_desc
FROM source_vehicles
