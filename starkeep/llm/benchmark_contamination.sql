WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, words[start:start + 9] AS words
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE kind = 'item' AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, start, size, words[start:start + size - 1] AS words
    FROM split, (SELECT DISTINCT size FROM windows),
        unnest(generate_series(1, len(words) - size + 1)) AS starts(start)
    WHERE kind = 'doc'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM stretches JOIN windows USING (words, size), unnest(range(start, start + size)) AS hit(word)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(n_hit, 0) > 0 AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE kind = 'doc'
