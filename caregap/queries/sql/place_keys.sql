WITH names AS (
    SELECT name FROM county_shapes
    UNION SELECT from_name FROM county_aliases
    UNION SELECT to_name FROM county_aliases
    UNION SELECT trim(regexp_replace(county_parish, '[\s\v\x{85}\pZ]+', ' ', 'g'))
    FROM facility_feed
), tokenized AS (
    SELECT name,
        regexp_extract_all(
            replace(lower(name), '.', ''), '(?s)[\pL\pN\pM_]+(?:[''’][\pL\pN\pM_]+)*|.'
        ) AS tokens
    FROM names
), capitalized AS (
    SELECT name,
        array_to_string([upper(t[1]) || t[2:] FOR t IN tokens IF t NOT IN ('county', 'cnty')], '')
            AS text
    FROM tokenized
)
SELECT name, coalesce(trim(regexp_replace(text, '[\s\v\x{85}\pZ]+', ' ', 'g')), '') AS tidy,
    nullif(tidy, '') AS match_key
FROM capitalized
WHERE name IS NOT NULL
