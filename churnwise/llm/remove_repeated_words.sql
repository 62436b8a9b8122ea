-- Words left in every document once all words under a repeated window of 35 words are gone.
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, place, array_to_string(words[place:place + 34], ' ') AS phrase
    FROM (SELECT row_id, words, unnest(range(1, len(words) - 33)) AS place FROM split)
), repeated AS (
    SELECT row_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1
), gone AS (
    SELECT DISTINCT row_id, unnest(range(place, place + 35)) AS place FROM repeated
), kept AS (
    SELECT row_id, string_agg(word, ' ' ORDER BY place) AS kept, count(*) AS n
    FROM (SELECT row_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split)
    ANTI JOIN gone USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)
