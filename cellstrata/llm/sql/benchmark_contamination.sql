WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 10)],
        (SELECT list(DISTINCT least(len(words), 10)) FROM worded WHERE is_item))) AS size
    FROM worded
), stretches AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[place + 1 : place + size], ' ')
            FOR place IN range(len(words) - size + 1)]) AS stretch
    FROM sized
    WHERE size > 0
), hit_words AS (
    SELECT docs.id, items.id::varchar AS item_id, unnest(range(docs.start, docs.start + docs.size)) AS word
    FROM stretches AS docs JOIN stretches AS items USING (stretch)
    WHERE items.is_item AND NOT docs.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
