-- uses: ingest_facilities
SELECT state, ccn,
    try_cast(regexp_extract(longitude, '^[-+0-9.eE]+$') AS DOUBLE) AS lon,
    try_cast(regexp_extract(latitude, '^[-+0-9.eE]+$') AS DOUBLE) AS lat
FROM ingest_facilities
WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0)
