WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') AS text FROM registry_files
), tokenized AS (
    SELECT file_id, text,
        regexp_extract_all(text || chr(13) || chr(10), '("(?:[^"]|"")*"|[^",\n]*?)(?:,|\r?\n)')
            AS tokens
    FROM texts
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS nth
    FROM tokenized
    WHERE array_to_string(tokens, '') = text || chr(13) || chr(10)
), lined AS (
    SELECT file_id, nth, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lined QUALIFY field != '' OR count(*) OVER (PARTITION BY file_id, line) > 1
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
    row_number() OVER (PARTITION BY file_id, line ORDER BY nth)::INTEGER AS position,
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS text
FROM filled
