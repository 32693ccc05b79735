-- One row per field of each well-formed record.
WITH split AS (
    SELECT record_id, table_name, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1) AS raw
    FROM landing_records
    WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
), unquoted AS (
    SELECT record_id, declared_columns.*, nullif(
        CASE WHEN raw[column_position] LIKE '"%' THEN replace(raw[column_position][2:-2], '""', '"')
             ELSE raw[column_position] END, '') AS text
    FROM split JOIN declared_columns USING (table_name)
    QUALIFY count(*) OVER (PARTITION BY record_id) = len(raw)
)
SELECT *, text IS NULL OR coalesce(CASE kind
    WHEN 'text' THEN size IS NULL OR length(text) <= size
    WHEN 'int' THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INTEGER) IS NOT NULL
    WHEN 'decimal' THEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') AND CASE size
        WHEN 2 THEN abs(try_cast(text AS DECIMAL(18, 2))) < 100000000
        ELSE abs(try_cast(text AS DECIMAL(18, 6))) < 10000 END
    ELSE regexp_full_match(text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
        AND year(try_cast(trim(text) AS TIMESTAMP)) >= 1
    END, false) AS fits
FROM unquoted
