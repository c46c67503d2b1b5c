-- uses: ingest_agencies
WITH RECURSIVE ties AS (
    SELECT [state, ccn] AS agency, [phone] AS tie
    FROM ingest_agencies
    WHERE ccn IS NOT NULL AND length(phone) = 10 AND phone != repeat(phone[1], 10)
    UNION ALL
    SELECT [state, ccn], [state, zip, upper(address)]
    FROM ingest_agencies
    WHERE ccn IS NOT NULL AND zip != '' AND address != ''
), labels (agency, label) USING KEY (agency) AS (
    SELECT [state, ccn], [state, ccn] FROM ingest_agencies WHERE ccn IS NOT NULL
    UNION ALL
    SELECT agency, min(offer)
    FROM (SELECT tie, min(label) AS offer FROM labels JOIN ties USING (agency) GROUP BY tie)
    JOIN ties USING (tie)
    JOIN recurring.labels known USING (agency)
    WHERE offer < known.label
    GROUP BY agency
)
SELECT agency[1] AS state, agency[2] AS ccn, label[1] AS network_state, label[2] AS network_ccn,
    count(*) OVER (PARTITION BY label) AS network_size
FROM labels
