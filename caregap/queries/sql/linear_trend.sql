-- uses: scatter_dataset
WITH points AS (
    SELECT state, aging_share AS x, providers_per_10k_65p AS y FROM scatter_dataset WHERE tier < 4
)
SELECT state, count(*) AS n_points,
    if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    if(count(DISTINCT y) > 1, slope * slope * var_pop(x) / var_pop(y), NULL) AS r2,
    min(x) AS x_min, max(x) AS x_max,
    intercept + slope * x_min AS y_at_min, intercept + slope * x_max AS y_at_max,
    printf(
        'Eligible counties trend: slope = %.2f providers per 10k 65+ '
            || 'per +1.0 in aging share; R² = %.3f',
        slope, r2
    ) AS caption
FROM points
GROUP BY state
