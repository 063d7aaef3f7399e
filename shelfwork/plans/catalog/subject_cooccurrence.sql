-- The pairs of subjects that share at least two records. (DuckDB)
WITH record_subjects AS (
    SELECT DISTINCT
        bib_id,
        trim(regexp_replace(
            regexp_replace(lower(raw), '[[:punct:]]', '', 'g'), '[[:space:]]+', ' ', 'g'
        ), ' ') AS subject
    FROM (SELECT bib_id, unnest(subjects) AS raw FROM stored_bibs)
    WHERE subject <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY subject) AS records FROM record_subjects)
SELECT
    a.subject AS subject_a,
    b.subject AS subject_b,
    count(*) AS together,
    a.records AS records_a,
    b.records AS records_b,
    count(*) * (SELECT count(DISTINCT bib_id) FROM counted) / (a.records * b.records) AS lift
FROM counted AS a JOIN counted AS b ON a.bib_id = b.bib_id AND a.subject < b.subject
GROUP BY a.subject, b.subject, a.records, b.records
HAVING together >= 2
