-- uses: override_values
SELECT z.*, count(o.rule_id) AS n_agencies
FROM zip_overrides z
LEFT JOIN override_values o ON o.rule_id = z.rule_id
GROUP BY ALL
