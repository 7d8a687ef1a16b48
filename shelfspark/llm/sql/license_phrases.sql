-- Where each document has one of three common license phrases.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(range(len(words)), lambda i: {
        'start': i,
        'label': CASE WHEN words[i + 1] = 'cc' AND words[i + 2] = 'by' THEN 'cc-by'
                      WHEN words[i + 1] = 'general' AND words[i + 2] = 'public' AND words[i + 3] = 'license' THEN 'gpl'
                      WHEN words[i + 1] = 'all' AND words[i + 2] = 'rights' AND words[i + 3] = 'reserved' THEN 'reserved' END
    }), lambda place: place.label IS NOT NULL) AS places
    FROM texts
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(list_transform(places, lambda place: place.label))), ','), '') AS base_labels
FROM found
