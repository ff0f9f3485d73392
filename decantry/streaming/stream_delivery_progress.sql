SELECT delivery_id, count(actual)::INTEGER AS files_seen,
       coalesce(sum(actual), 0)::BIGINT AS records_seen, last_received_at,
       CASE WHEN bool_or(status = 'NO_MANIFEST') THEN 'NO_MANIFEST'
            WHEN bool_or(actual > reported) THEN 'OVERFULL'
            WHEN bool_or(status IN ('FILE_MISSING', 'MISMATCH')) THEN 'WAITING'
            ELSE 'COMPLETE' END AS state
FROM file_counts
JOIN (SELECT delivery_id, max(received_at) AS last_received_at FROM delivery_lines GROUP BY ALL)
    USING (delivery_id)
GROUP BY delivery_id, last_received_at
