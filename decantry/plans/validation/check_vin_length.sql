SELECT count(*) AS row_count, count(*) FILTER (place IS NULL) AS short_rows,
       min(isn) FILTER (place IS NULL) AS first_isn, short_rows = 0 AS passed,
       count(*) FILTER (place = 1) AS distinct_vins,
       count(*) FILTER (place > 1) AS duplicates_removed, coalesce(max(place), 0) AS largest_group
FROM clean_vehicles LEFT JOIN ranked USING (isn)
