-- uses: qc_unmatched_postal_codes, geocode_by_name
WITH favorites AS (
    SELECT state, zip, geoid, count(*) AS votes, sum(count(*)) OVER (PARTITION BY state, zip) AS n
    FROM geocode_by_name
    WHERE ccn IS NOT NULL AND geoid IS NOT NULL
    GROUP BY state, zip, geoid
    QUALIFY row_number() OVER (PARTITION BY state, zip ORDER BY votes DESC, geoid) = 1
)
SELECT state, zip, n_agencies, coalesce(n, 0)::BIGINT AS n_examples, geoid AS predicted_geoid,
    votes / n AS confidence
FROM qc_unmatched_postal_codes
LEFT JOIN favorites USING (state, zip)
