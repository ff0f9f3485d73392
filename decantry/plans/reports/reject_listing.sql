SELECT reject_id AS list_no, source_file, source_isn, reason, detail FROM rejects
