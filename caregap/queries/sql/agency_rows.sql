WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY agency_feed) AS copy_no FROM agency_feed
), squished AS (
    SELECT release_date, received_at, copy_no,
        CASE WHEN trim(COLUMNS(* EXCLUDE (release_date, received_at, copy_no)), ' ' || chr(9))
                NOT IN ('', 'NA', 'N/A', 'NULL')
            THEN trim(regexp_replace(
                COLUMNS(* EXCLUDE (release_date, received_at, copy_no)),
                '[\s\v\x{85}\pZ]+', ' ',
                'g'
            ))
        END
    FROM numbered
)
SELECT upper(state) AS state,
    nullif(regexp_replace(cms_certification_number_ccn, '[^0-9]', '', 'g'), '') AS ccn,
    provider_name, address, city_town AS city,
    nullif(regexp_extract(zip_code, '[0-9]{5}'), '') AS zip,
    regexp_replace(telephone_number, '[^0-9]', '', 'g') AS phone,
    cms_certification_number_ccn AS ccn_text, zip_code AS zip_text, release_date, received_at,
    copy_no
FROM squished
WHERE upper(state) IN (SELECT state FROM state_codes)
