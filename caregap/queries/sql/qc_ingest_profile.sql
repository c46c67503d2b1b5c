-- uses: registry_rows
SELECT registry, state, count(*) AS n_rows, count(DISTINCT ccn) AS distinct_ccn,
    count(*) - count(ccn) AS missing_ccn, count(*) - count(zip) AS missing_zip,
    if(registry = 'snf', count(*) - count(nullif(county_name, '')), NULL) AS missing_county,
    if(registry = 'hha', count(*) - count(nullif(city, '')), NULL) AS missing_city
FROM registry_rows
GROUP BY registry, state
