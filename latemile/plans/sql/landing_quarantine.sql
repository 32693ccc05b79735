WITH links AS (
    SELECT record_id, parent_table, text
    FROM landing_fields JOIN declared_foreign_keys USING (table_name, column_name)
    ANTI JOIN stored_parent_keys USING (parent_table, text)
    WHERE text IS NOT NULL
), sound AS (
    SELECT record_id AS parent_record, table_name AS parent_table, key_text AS text
    FROM landing_faults
    WHERE fault IS NULL
), orphaned_orders AS (
    SELECT record_id FROM links ANTI JOIN sound USING (parent_table, text) WHERE parent_table = 'customers'
), dangling AS (
    SELECT record_id
    FROM links
    ANTI JOIN (FROM sound WHERE parent_record NOT IN (FROM orphaned_orders)) USING (parent_table, text)
), checked AS (
    SELECT *, record_id IN (FROM dangling) AS dangles,
        coalesce(fault, CASE WHEN record_id IN (FROM dangling) AND table_name <> 'products' THEN 'orphan' END)
        AS rejection
    FROM landing_faults
)
SELECT record_id, table_name, CASE
    WHEN rejection IS NOT NULL THEN rejection
    WHEN key_text IS NOT NULL AND row_number() OVER claims > 1 THEN 'duplicate'
    WHEN dangles THEN 'repaired'
    ELSE 'accepted' END AS verdict
FROM checked
WINDOW claims AS (
    PARTITION BY table_name, key_text, rejection
    ORDER BY
        if(table_name = 'order_reviews', try_cast(trim(fields[6]) AS TIMESTAMP), NULL) NULLS LAST,
        if(table_name = 'order_reviews', try_cast(trim(fields[7]) AS TIMESTAMP), NULL) NULLS LAST,
        record_id
)
