SELECT
    table_name, file_name, count(*) AS record_count,
    count(*) FILTER (fault IS NULL) AS accepted,
    count(*) FILTER (fault = 'unknown_table') AS unknown_table,
    count(*) FILTER (fault = 'malformed') AS malformed,
    count(*) FILTER (fault = 'bad_value') AS bad_value,
    count(*) FILTER (fault = 'missing_value') AS missing_value
FROM landing_faults
GROUP BY ALL
