-- uses: ingest_agencies
SELECT * FROM ingest_agencies
