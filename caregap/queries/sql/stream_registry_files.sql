-- uses: validate_registry_files
SELECT registry, make_timestamp(epoch_us(received_at))::DATE AS received_on, status,
    count(*) AS n_files, sum(if(status = 'ok', n_records, 0))::BIGINT AS n_records
FROM validate_registry_files
JOIN registry_files USING (file_id, registry)
GROUP BY ALL
