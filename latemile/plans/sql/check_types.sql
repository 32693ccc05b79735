SELECT
    table_name, column_name, count(text) AS values_checked, count(*) FILTER (NOT fits) AS bad_values,
    min(record_id) FILTER (NOT fits) AS first_bad_record_id
FROM declared_columns LEFT JOIN landing_fields USING (table_name, column_name)
GROUP BY ALL
