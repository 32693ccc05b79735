-- Every record with its fields and what is wrong with it on its own.
SELECT record_id, records.table_name, file_name, csv_text, fields, key_text, CASE
    WHEN records.table_name NOT IN (SELECT table_name FROM declared_columns) THEN 'unknown_table'
    WHEN fields IS NULL THEN 'malformed'
    WHEN NOT all_fit THEN 'bad_value'
    WHEN incomplete THEN 'missing_value' END AS fault
FROM landing_records AS records LEFT JOIN (
    SELECT
        record_id,
        list(text ORDER BY column_position) AS fields,
        bool_and(fits) AS all_fit,
        bool_or(required AND text IS NULL) AS incomplete,
        CASE WHEN bool_and(fits AND text IS NOT NULL) FILTER (in_key) THEN
            string_agg(if(kind = 'int', try_cast(text AS INTEGER)::VARCHAR, text), '/' ORDER BY column_position)
            FILTER (in_key) END AS key_text
    FROM landing_fields
    GROUP BY record_id
) USING (record_id)
