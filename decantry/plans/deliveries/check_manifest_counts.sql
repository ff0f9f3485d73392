SELECT delivery_id, file_name, reported, actual, status FROM file_counts
