-- uses: scan_lookup_json
SELECT state, zip5, county_geoid, tot_ratio AS hud_tot_ratio,
    make_timestamp(epoch_us(fetched_at))::DATE AS retrieval_date
FROM scan_lookup_json
QUALIFY row_number() OVER (
    PARTITION BY state, zip5 ORDER BY fetched_at DESC, tot_ratio DESC, res_ratio DESC, county_geoid
) = 1
