SELECT isn, fine_no, min(isn) OVER stop AS first_isn, count(*) OVER stop AS group_size
FROM clean_fines JOIN real_days ON day_text = offence_yyyymmdd
WHERE plate_no IS NOT NULL
WINDOW stop AS (PARTITION BY plate_no, day, location, amount, offender_national_id)
QUALIFY isn > first_isn
