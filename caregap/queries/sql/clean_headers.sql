-- uses: upload_fields
WITH named AS (
    SELECT file_id, position, text AS raw_name,
        replace(replace(translate(text, '''"', ''), '%', ' percent '), '#', ' number ') AS spelled,
        regexp_replace(strip_accents(spelled), '([a-z])([A-Z])', '\1 \2', 'g') AS split_once,
        lower(regexp_replace(split_once, '([A-Z])([A-Z][a-z])', '\1 \2', 'g')) AS words,
        trim(regexp_replace(words, '[^a-z0-9]+', '_', 'g'), '_') AS joined,
        if(regexp_matches(joined, '^[a-z]'), joined, 'x' || joined) AS name
    FROM upload_fields
    WHERE record_no = 0
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY position) AS nth FROM named
)
SELECT file_id, position, raw_name, if(nth = 1, name, name || '_' || nth) AS column_name
FROM counted
