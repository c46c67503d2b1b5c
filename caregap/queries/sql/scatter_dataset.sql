-- uses: preparedness_metrics, scatter_axes
SELECT state, county_geoid, aging_share, providers_per_10k_65p, tier,
    ['Zero providers (eligible)', 'Low density (Q1)', 'Higher capacity (Q2–Q4)', 'Not ranked'][tier]
        AS point_group,
    ['#C65D57', '#E3A84A', '#5B7DAA', '#BDBDBD'][tier] AS color
FROM preparedness_metrics
JOIN scatter_axes USING (state)
WHERE aging_share BETWEEN x_low AND x_high AND providers_per_10k_65p BETWEEN y_low AND y_high
