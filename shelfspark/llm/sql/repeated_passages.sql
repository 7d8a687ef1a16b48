-- Each document's words lost to 50-word passages of documents with smaller ids, and a digest of the words left.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_id, doc_id, len(words) AS n_words,
           unnest(if(len(words) = 0, [NULL], words)) AS word, unnest(range(len(words))) AS place
    FROM texts
), passages AS (
    SELECT *, if(place + 50 <= n_words, md5_number(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeated
    FROM passages
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM marked
GROUP BY row_id, doc_id, n_words
