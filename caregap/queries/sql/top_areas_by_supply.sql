-- uses: area_supply
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY providers_total DESC, county_geoid)::INTEGER
        AS position,
    county_geoid, hha_n, snf_n, providers_total
FROM area_supply
QUALIFY position <= 10
