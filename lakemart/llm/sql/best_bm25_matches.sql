-- The ten best BM25 matches of every document whose id is divisible by 100, by scoring all pairs.
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+')) AS term
    FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS repeats,
           sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS holders
    FROM words GROUP BY doc_id, term
), corpus AS (
    SELECT count(*) AS size, (SELECT count(*) FROM words) / count(*) AS mean_length FROM documents
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           sum(ceil(2 ** 30 * q.repeats * ln(1 + (size - d.holders + 0.5) / (d.holders + 0.5))
                    * d.repeats * 2.2 / (d.repeats + 1.2 * (0.25 + 0.75 * d.length / mean_length))
           )) / 2 ** 30 AS score
    FROM postings q JOIN postings d USING (term), corpus
    WHERE q.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
