-- uses: preparedness_metrics
SELECT geoid AS county_geoid, state, tier, preparedness_4cat,
    ['#C65D57', '#E3A84A', '#5B7DAA', '#D9D9D9'][tier] AS fill_color,
    if(tier = 1, county_name, NULL) AS label,
    len(geometry)::INTEGER AS n_polygons, len(flatten(flatten(geometry))) AS n_vertices
FROM county_shapes
LEFT JOIN preparedness_metrics m ON m.county_geoid = geoid
