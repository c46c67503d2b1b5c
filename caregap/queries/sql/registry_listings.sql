-- uses: registry_rows
SELECT *
FROM registry_rows
WHERE ccn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY registry, state, ccn, release_date ORDER BY received_at DESC, preference
) = 1
