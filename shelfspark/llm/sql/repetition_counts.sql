-- Each document's words, symbols and repeats, and whether it fails one of the two basic quality rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), trigrams AS (
    SELECT digest, unnest(range(1, len(words) - 1)) AS place,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])) AS trigram
    FROM (SELECT DISTINCT md5(text) AS digest, words FROM texts)
), repeats AS (
    SELECT digest, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT digest, unnest([place, place + 1, place + 2]) AS place
        FROM (SELECT * FROM trigrams QUALIFY count(*) OVER (PARTITION BY digest, trigram) > 1)
    )
    GROUP BY digest
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM texts
LEFT JOIN repeats ON digest = md5(text)
