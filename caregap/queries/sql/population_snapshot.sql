WITH pulls AS (
    SELECT geoid, vintage,
        CASE WHEN count(dp05_0001e) OVER pull > 0 AND count(dp05_0024e) OVER pull > 0 THEN 'codes'
            WHEN count(total_pope) OVER pull > 0 AND count(pop_65pe) OVER pull > 0 THEN 'aliases'
            ELSE 'unknown'
        END AS layout,
        try_cast(regexp_extract(COLUMNS('dp05|pop'), '^[ \t]*([-+0-9.eE]+)[ \t]*$', 1) AS DOUBLE)
    FROM county_population
    WINDOW pull AS (PARTITION BY geoid[:2], vintage)
), chosen AS (
    SELECT DISTINCT geoid, vintage, layout,
        CASE layout WHEN 'codes' THEN dp05_0001e WHEN 'aliases' THEN total_pope END AS total,
        CASE layout WHEN 'codes' THEN dp05_0024e WHEN 'aliases' THEN pop_65pe END AS older
    FROM pulls
)
SELECT geoid AS county_geoid, vintage, layout,
    if(isfinite(total), total, NULL) AS total_pop, if(isfinite(older), older, NULL) AS pop_65p
FROM chosen
