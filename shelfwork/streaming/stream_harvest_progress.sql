-- Records and errors per set and UTC day. (DuckDB)
SELECT
    CASE WHEN oai_record IS NULL THEN oai_error.set_id ELSE oai_record.set_id END AS set_id,
    CAST(make_timestamp(epoch_us(harvested_at)) AS DATE) AS day,
    count(oai_record) AS records,
    count(oai_error) AS errors,
    max(harvested_at) AS last_at
FROM (SELECT DISTINCT * FROM oai_envelopes)
WHERE oai_record IS NOT NULL OR oai_error IS NOT NULL
GROUP BY ALL
