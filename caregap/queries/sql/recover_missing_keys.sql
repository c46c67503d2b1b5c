-- uses: registry_rows
SELECT registry, state, upper(provider_name) AS name_key, zip,
    count(*) - count(ccn) AS n_keyless_rows, count(DISTINCT ccn) AS n_candidates,
    if(n_candidates = 1, min(ccn), NULL) AS recovered_ccn
FROM registry_rows
WHERE provider_name != '' AND zip != ''
GROUP BY registry, state, name_key, zip
HAVING n_keyless_rows > 0
