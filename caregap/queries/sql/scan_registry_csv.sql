-- uses: upload_fields, clean_headers
SELECT file_id, record_no, position, column_name,
    if(trim(text, ' ' || chr(9)) IN ('', 'NA', 'N/A', 'NULL'), NULL, trim(text, ' ' || chr(9)))
        AS value
FROM (SELECT DISTINCT file_id, record_no FROM upload_fields WHERE record_no > 0)
JOIN clean_headers USING (file_id)
LEFT JOIN upload_fields USING (file_id, record_no, position)
