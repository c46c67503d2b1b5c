-- uses: clean_headers
WITH candidates (field, registries, names) AS (
    VALUES
        ('ccn', ['snf', 'hha'], ['cms_certification_number_ccn', 'cms_certification_number',
            'provider_ccn', 'provider_id', 'ccn']),
        ('provider_name', ['snf', 'hha'], ['provider_name', 'facility_name', 'name']),
        ('state', ['snf', 'hha'], ['state', 'provider_state', 'state_code']),
        ('city', ['snf'], ['city', 'city_town', 'provider_city']),
        ('city', ['hha'], ['city', 'city_town', 'provider_city', 'city_name']),
        ('zip', ['snf'], ['zip_code', 'zip', 'provider_zip_code']),
        ('zip', ['hha'], ['zip_code', 'zip', 'provider_zip_code', 'zip5']),
        ('county_raw', ['snf'], ['county_parish', 'county', 'county_name']),
        ('latitude', ['snf'], ['latitude', 'lat']),
        ('longitude', ['snf'], ['longitude', 'lon', 'lng']),
        ('address', ['hha'], ['address', 'street_address', 'provider_address', 'address_line_1']),
        ('phone', ['hha'], ['phone_number', 'phone', 'provider_phone', 'telephone_number'])
)
SELECT file_id, field, arg_min(position, list_position(names, column_name)) AS position
FROM clean_headers
JOIN registry_files USING (file_id)
JOIN candidates ON list_contains(registries, registry) AND list_contains(names, column_name)
GROUP BY file_id, field
