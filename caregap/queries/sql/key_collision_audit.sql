-- uses: registry_rows
SELECT registry, state, ccn, count(DISTINCT id) AS n_ids,
    string_agg(DISTINCT id, ',' ORDER BY id) AS source_ids, count(*) AS n_rows
FROM (SELECT *, regexp_replace(upper(ccn_text), '[^A-Z0-9]', '', 'g') AS id FROM registry_rows)
WHERE ccn IS NOT NULL
GROUP BY registry, state, ccn
HAVING n_ids > 1
