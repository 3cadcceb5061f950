WITH counts AS (
    SELECT doc_id, lower(word) AS term, count(*) AS freq
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z]{2,}')) AS word FROM documents) GROUP BY ALL
), weights AS (
    SELECT *, freq * (ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
    FROM counts
)
SELECT doc_id, term, (row_number() OVER (PARTITION BY doc_id ORDER BY raw DESC, term))::INT AS term_rank, freq,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS tfidf
FROM weights QUALIFY term_rank <= 10
