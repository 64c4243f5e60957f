"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

from visitodds.llm.quality_rules import (
    BULLET_LINE_PATTERN,
    ELLIPSIS_LINE_PATTERN,
    STOP_WORDS,
    WORD_PATTERN,
)

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY i <= greatest(n - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM reach GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

DOCUMENT_RULE_VERDICTS_SQL = f"""
WITH
parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM parts),
windows AS (
    SELECT doc_id, i,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY i <= n - 4),
repeated AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(i, i + 5)) FROM repeated),
counts AS (
    SELECT doc_id, len(words) AS n_words,
        len(body) - len(regexp_replace(body, '{WORD_PATTERN}', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered WHERE covered.doc_id = parts.doc_id) AS n_repeat_words,
        len(regexp_extract_all(body, '\\p{{Lu}}')) AS capitals,
        len([word FOR word IN words IF word IN {(*STOP_WORDS, *map(str.capitalize, STOP_WORDS))}]) AS stops,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '{BULLET_LINE_PATTERN}')]) AS bullets,
        len([line FOR line IN lines IF regexp_matches(line, '{ELLIPSIS_LINE_PATTERN}')]) AS ellipses
    FROM parts),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_passages', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(2 * capitals > word_chars, 'capitals', NULL),
        if(n_words >= 50 AND 50 * stops < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(n_words >= 50 AND 10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(n_words >= 50 AND 10 * ellipses > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM (SELECT page_id, html FROM pages))
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS error
FROM payloads
"""
