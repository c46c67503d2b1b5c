-- uses: agency_rows
SELECT a.state, a.city, a.address, a.zip, min(rule_id) AS rule_id,
    arg_min(zip_to, rule_id) AS zip_to
FROM (SELECT DISTINCT state, city, address, zip FROM agency_rows) a
JOIN zip_overrides o ON o.state = a.state AND o.city = upper(a.city) AND o.zip_from = a.zip
    AND contains(upper(a.address), o.address_text)
GROUP BY ALL
