SELECT
    table_name, column_name, count(record_id) AS records_checked,
    count(record_id) FILTER (text IS NULL) AS missing_values,
    min(record_id) FILTER (text IS NULL) AS first_missing_record_id
FROM declared_columns LEFT JOIN landing_fields USING (table_name, column_name)
WHERE declared_columns.required
GROUP BY ALL
