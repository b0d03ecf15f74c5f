"""Brute-force DuckDB reference queries that reproduce the results of ``reports``."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""

PASSAGE_REMOVALS = r"""
WITH
worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place, word, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query.vec_id AS query_id,
       CAST(row_number() OVER (
           PARTITION BY query.vec_id ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id) AS INT)
           AS rank,
       other.vec_id, CAST(list_dot_product(query.vector, other.vector) AS BIGINT) AS score
FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION = r"""
WITH
texts AS (
    SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT true, NULL, CAST(item_id AS VARCHAR), text FROM benchmark),
worded AS (
    SELECT is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.place, found.place + found.width)) AS place
    FROM windows found JOIN windows item USING (run) WHERE item.is_item AND NOT found.is_item),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE NOT is_item
"""
