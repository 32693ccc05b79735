SELECT
    table_name, key_text, count(*) AS record_count, count(DISTINCT csv_text) AS version_count,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM landing_faults
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
