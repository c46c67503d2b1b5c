-- uses: scan_registry_csv, upload_columns
WITH cells AS (
    SELECT file_id, record_no, registry, field,
        trim(regexp_replace(value, '[\s\v\x{85}\pZ]+', ' ', 'g')) AS text
    FROM scan_registry_csv
    JOIN registry_files USING (file_id)
    LEFT JOIN upload_columns USING (file_id, position)
)
SELECT file_id, record_no, registry,
    nullif(regexp_replace(max(text) FILTER (field = 'ccn'), '[^0-9]', '', 'g'), '') AS ccn,
    max(text) FILTER (field = 'provider_name') AS provider_name,
    upper(max(text) FILTER (field = 'state')) AS state,
    max(text) FILTER (field = 'city') AS city,
    nullif(regexp_extract(max(text) FILTER (field = 'zip'), '[0-9]{5}'), '') AS zip,
    max(text) FILTER (field = 'county_raw') AS county_raw,
    max(text) FILTER (field = 'latitude') AS latitude,
    max(text) FILTER (field = 'longitude') AS longitude,
    max(text) FILTER (field = 'address') AS address,
    regexp_replace(max(text) FILTER (field = 'phone'), '[^0-9]', '', 'g') AS phone
FROM cells
GROUP BY file_id, record_no, registry
