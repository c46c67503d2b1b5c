WITH answers AS (
    SELECT request_id, state, state_code, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.results[*]') AS results
    FROM (SELECT DISTINCT * FROM zip_lookup_responses)
    JOIN state_codes USING (state)
    WHERE http_status < 400
), elements AS (
    SELECT * EXCLUDE (results), unnest(results) AS r, generate_subscripts(results, 1) AS nth
    FROM answers
), fields AS (
    SELECT request_id, nth, state, state_code, fetched_at,
        coalesce(r ->> 'zip', r ->> 'ZIP', r ->> 'zipcode', r ->> 'zip_code') AS zip,
        coalesce(r ->> 'geoid', r ->> 'GEOID') AS county_geoid,
        r ->> 'res_ratio' AS res_ratio, r ->> 'bus_ratio' AS bus_ratio,
        r ->> 'oth_ratio' AS oth_ratio, r ->> 'tot_ratio' AS tot_ratio
    FROM elements
)
SELECT request_id, nth::INTEGER AS position, state, fetched_at,
    lpad(regexp_replace(zip, '[^0-9]', '', 'g')[:5], 5, '0') AS zip5, county_geoid,
    try_cast(regexp_extract(COLUMNS('_ratio$'), '^[ \t]*([-+0-9.eE]+)[ \t]*$', 1) AS DOUBLE)
FROM fields
WHERE regexp_matches(zip, '[0-9]') AND starts_with(county_geoid, state_code)
