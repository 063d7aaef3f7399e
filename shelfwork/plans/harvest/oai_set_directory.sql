-- The sets that were announced or delivered from, with their counts. (DuckDB)
WITH envelopes AS (SELECT DISTINCT * FROM oai_envelopes),
listed AS (
    SELECT
        oai_set.id AS set_id,
        first(oai_set.name ORDER BY harvested_at DESC, envelope_id DESC)
            FILTER (WHERE oai_set.name IS NOT NULL) AS name,
        count(*) AS listings
    FROM envelopes
    WHERE oai_set.id IS NOT NULL
    GROUP BY oai_set.id
),
delivered AS (
    SELECT
        oai_record.set_id AS set_id,
        count(*) AS deliveries,
        count(DISTINCT oai_record.id) AS records,
        max(harvested_at) AS last_delivery_at
    FROM envelopes
    WHERE oai_record.set_id IS NOT NULL
    GROUP BY oai_record.set_id
)
SELECT
    set_id,
    name,
    coalesce(listings, 0) AS listings,
    coalesce(deliveries, 0) AS deliveries,
    coalesce(records, 0) AS records,
    last_delivery_at
FROM listed FULL JOIN delivered USING (set_id)
