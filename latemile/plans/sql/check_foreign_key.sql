SELECT record_id, column_name, table_name, parent_table, text AS missing_value
FROM landing_fields
JOIN declared_foreign_keys USING (table_name, column_name)
ANTI JOIN (
    SELECT * FROM stored_parent_keys
    UNION ALL SELECT table_name, text FROM landing_fields WHERE column_position = 1
) USING (parent_table, text)
WHERE text IS NOT NULL
