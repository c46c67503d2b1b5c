-- uses: preparedness_metrics
WITH legend (tier, preparedness_4cat, fill_color) AS (
    VALUES
        (1, 'Zero providers (≥1,000 residents age 65+)', '#C65D57'),
        (2, 'Low density (lowest quartile, >0 providers)', '#E3A84A'),
        (3, 'Higher capacity (upper 75%)', '#5B7DAA'),
        (4, 'Not ranked (<1,000 residents age 65+)', '#D9D9D9')
)
SELECT *, (SELECT count(*) FROM preparedness_metrics m WHERE m.tier = legend.tier) AS n_counties
FROM legend
