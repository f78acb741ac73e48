"""DuckDB reference queries for the results of ``queries`` that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
    WITH steps AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM steps q JOIN steps c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0)
    QUALIFY rank <= 20"""

# The ``license_findings`` columns for the three most common license families.
LICENSE_FAMILY_PLACES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    places AS (
        SELECT doc_id, place, CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
                THEN 'gpl' END AS label
        FROM numbered
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL)
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
    GROUP BY doc_id, n_words"""

# ``archived_pages`` without the digests, because DuckDB does not support base32.
ARCHIVE_RECORD_TYPES = """
    SELECT page_id, strlen(payload) AS payload_bytes, if(page_id = stored, 'response', 'revisit') AS record_type,
        nullif(stored, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS stored
        FROM pages)"""

# The ``quality_rule_verdicts`` columns that depend only on a single document's text.
TEXT_STATISTICS = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
    phrases AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS covered_words
        FROM (
            SELECT doc_id, unnest(range(place, place + 3)) AS covered
            FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
        n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered_words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""
