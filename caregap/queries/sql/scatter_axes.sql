-- uses: preparedness_metrics
SELECT state,
    greatest(0, quantile_cont(aging_share, 0.02)) AS x_low,
    least(1, quantile_cont(aging_share, 0.98)) AS x_high,
    0::DOUBLE AS y_low,
    quantile_cont(providers_per_10k_65p, 0.95) AS y_high
FROM preparedness_metrics
WHERE isfinite(aging_share) AND isfinite(providers_per_10k_65p)
GROUP BY state
