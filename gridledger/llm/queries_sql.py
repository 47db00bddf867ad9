"""Independent DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_WORD_WINDOWS = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
        FROM words QUALIFY place + 12 <= n
    ), repeats AS (
        SELECT doc_id, place, true AS is_repeat FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id
    ), marked AS (
        SELECT doc_id, place, word,
            count(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) > 0 AS is_removed
        FROM words LEFT JOIN repeats USING (doc_id, place)
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM words QUALIFY place + 4 <= n OR place = 1
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), meetings AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

EMBEDDING_DUPLICATES = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
    ), links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
    ), reach(vec_id, reached) AS (
        SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(reached) AS component_id,
        vec_id = min(reached) AS kept
    FROM reach GROUP BY vec_id"""
