-- uses: registry_rows
WITH counts AS (
    SELECT registry, state, nullif(if(registry = 'snf', county_name, zip), '') AS value,
        count(*) AS n
    FROM registry_rows
    GROUP BY ALL
)
SELECT registry, state,
    row_number() OVER (PARTITION BY registry, state ORDER BY n DESC, value)::INTEGER AS position,
    value, n
FROM counts
QUALIFY position <= 25
