-- uses: geocode_by_name, boundary_vertices
WITH readings (state, ccn, geoid, repair, lon_text, lat_text) AS (
    SELECT state, ccn, geoid, 'swapped', latitude, longitude FROM geocode_by_name
    UNION ALL
    SELECT state, ccn, geoid, 'lost_sign', '-' || longitude, latitude FROM geocode_by_name
    UNION ALL
    SELECT state, ccn, geoid, 'decimal_comma',
        replace(longitude, ',', '.'), replace(latitude, ',', '.')
    FROM geocode_by_name
    WHERE longitude LIKE '%,%' OR latitude LIKE '%,%'
), points AS (
    SELECT state, ccn, geoid, repair,
        try_cast(regexp_extract(lon_text, '^[-+0-9.eE]+$') AS DOUBLE) AS lon,
        try_cast(regexp_extract(lat_text, '^[-+0-9.eE]+$') AS DOUBLE) AS lat
    FROM readings
)
SELECT points.*
FROM points
JOIN boundary_vertices USING (geoid)
WHERE least(y, next_y) <= lat AND lat < greatest(y, next_y)
    AND lon < x + (lat - y) / (next_y - y) * (next_x - x)
GROUP BY ALL
HAVING count(*) % 2 = 1
