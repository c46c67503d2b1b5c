-- uses: place_keys
WITH squished AS (
    SELECT release_date, received_at,
        CASE WHEN trim(COLUMNS(* EXCLUDE (release_date, received_at)), ' ' || chr(9))
                NOT IN ('', 'NA', 'N/A', 'NULL')
            THEN trim(regexp_replace(
                COLUMNS(* EXCLUDE (release_date, received_at)), '[\s\v\x{85}\pZ]+', ' ', 'g'
            ))
        END
    FROM facility_feed
)
SELECT upper(state) AS state,
    nullif(regexp_replace(cms_certification_number_ccn, '[^0-9]', '', 'g'), '') AS ccn,
    provider_name, county_parish AS county_raw, city_town AS city,
    nullif(regexp_extract(zip_code, '[0-9]{5}'), '') AS zip,
    latitude, longitude, tidy AS county_name,
    cms_certification_number_ccn AS ccn_text, release_date, received_at
FROM squished
LEFT JOIN place_keys ON name = county_parish
WHERE upper(state) IN (SELECT state FROM state_codes)
