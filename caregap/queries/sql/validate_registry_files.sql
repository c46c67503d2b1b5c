-- uses: upload_fields, clean_headers, upload_columns
WITH headers AS (
    SELECT file_id, count(*)::INTEGER AS n_columns,
        arg_min(column_name, position)
            FILTER (column_name IN ('zip', 'zipcode', 'zip_code', 'postal_code')) AS zip_column
    FROM clean_headers
    GROUP BY file_id
), shapes AS (
    SELECT file_id, zip_column, n_columns, count(*) - 1 AS n_records,
        count(*) FILTER (width < n_columns) AS n_short,
        count(*) FILTER (width > n_columns) AS n_long
    FROM (SELECT file_id, record_no, count(*) AS width FROM upload_fields GROUP BY ALL)
    JOIN headers USING (file_id)
    GROUP BY ALL
), found AS (
    SELECT file_id, list(field) AS fields FROM upload_columns GROUP BY file_id
)
SELECT file_id, registry,
    CASE WHEN n_columns IS NULL THEN if(contains(content, '"'), 'malformed', 'empty')
        WHEN NOT coalesce(list_contains(fields, 'ccn'), false) THEN 'no_key_column'
        WHEN NOT list_contains(fields, if(registry = 'snf', 'county_raw', 'zip'))
            THEN 'no_location_column'
        WHEN n_records = 0 THEN 'no_records'
        ELSE 'ok'
    END AS status,
    zip_column, n_columns, n_records, n_short, n_long
FROM registry_files
LEFT JOIN shapes USING (file_id)
LEFT JOIN found USING (file_id)
