-- uses: alias_targets
WITH RECURSIVE moves AS (
    SELECT * FROM alias_targets WHERE from_name != to_name
), walks (state, from_name, name, passed) AS (
    SELECT state, from_name, from_name, []::VARCHAR[] FROM alias_targets
    UNION ALL
    SELECT w.state, w.from_name, m.to_name, list_append(passed, name)
    FROM walks w
    JOIN moves m ON m.state = w.state AND m.from_name = name
    WHERE NOT list_contains(passed, name)
), ends AS (
    SELECT w.* FROM walks w ANTI JOIN moves m ON m.state = w.state AND m.from_name = name
)
SELECT state, from_name, name AS final_name, len(passed)::INTEGER AS hops, name IS NULL AS in_loop
FROM alias_targets
LEFT JOIN ends USING (state, from_name)
