SELECT isn AS source_isn, fine_no, amount, status, count(*) AS offence_count,
       string_agg(offence_code || ' ' || offence_desc, ' | ' ORDER BY seq_no) AS offences
FROM fines JOIN offences USING (fine_id)
GROUP BY ALL
HAVING count(*) > 2
