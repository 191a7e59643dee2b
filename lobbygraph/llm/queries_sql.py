"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
), components AS (
    SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

COLLOCATIONS = r"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM clauses GROUP BY lang
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM clauses, range(1, 6) sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100
), inside AS (
    SELECT lang, words[head:tail] AS words, f
    FROM counts, range(1, 6) heads(head), range(1, 6) tails(tail)
    WHERE head < tail AND tail <= len(counts.words) AND tail - head + 1 < len(counts.words)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts c
    WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND i.f >= c.f)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, l.f AS l, r.f AS r, CAST(n AS BIGINT) AS n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(l.f AS HUGEINT) * r.f) AS BIGINT) AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts l ON l.lang = c.lang AND l.words = c.words[:k]
    JOIN counts r ON r.lang = c.lang AND r.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
