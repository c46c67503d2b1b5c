-- uses: placed_agency_rows, facility_rows, county_by_name, supply_demand_rates
WITH agencies AS (
    SELECT release_date, state, ccn, county_geoid
    FROM placed_agency_rows
    QUALIFY row_number() OVER (
        PARTITION BY release_date, state, ccn ORDER BY provider_name, address, city, zip, phone
    ) = 1
), facilities AS (
    SELECT release_date, state, ccn, geoid AS county_geoid
    FROM facility_rows
    LEFT JOIN county_by_name USING (state, county_raw)
    QUALIFY row_number() OVER (
        PARTITION BY release_date, state, ccn
        ORDER BY provider_name, county_raw, city, zip, latitude, longitude
    ) = 1
), slots AS (
    SELECT release_date, state, county_geoid, pop_65p
    FROM supply_demand_rates,
        (SELECT release_date FROM agency_feed UNION SELECT release_date FROM facility_feed)
), counted AS (
    SELECT slots.*, coalesce(a.n, 0) AS hha_n, coalesce(f.n, 0) AS snf_n,
        if(pop_65p > 0, (hha_n + snf_n) / pop_65p * 10000, NULL) AS providers_per_10k_65p,
        if(pop_65p >= 1000, providers_per_10k_65p, NULL) AS rate
    FROM slots
    LEFT JOIN (SELECT * EXCLUDE (ccn), count(ccn) AS n FROM agencies GROUP BY ALL) a
        USING (release_date, state, county_geoid)
    LEFT JOIN (SELECT * EXCLUDE (ccn), count(ccn) AS n FROM facilities GROUP BY ALL) f
        USING (release_date, state, county_geoid)
), tiered AS (
    SELECT *, quantile_cont(rate, 0.25) OVER (PARTITION BY release_date, state) AS cut,
        CASE WHEN rate = 0 THEN 1 WHEN rate <= cut THEN 2 WHEN rate > cut THEN 3 ELSE 4 END AS tier
    FROM counted
)
SELECT release_date, state, county_geoid, hha_n, snf_n, providers_per_10k_65p, tier,
    lag(tier) OVER (PARTITION BY county_geoid ORDER BY release_date) AS previous_tier
FROM tiered
