"""Brute-force reference implementations of the deduplication queries in DuckDB SQL."""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

LINE_DEDUP = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS wording
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
sites AS (SELECT source, count(*) AS n_pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT lines.source, wording
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE wording <> ''
    GROUP BY lines.source, wording, n_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / n_pages > 0.02e0),
edited AS (
    SELECT doc_id, count(boilerplate.wording) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.wording IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.wording = boilerplate.wording
    GROUP BY doc_id)
SELECT doc_id, source, edited.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN edited USING (doc_id)"""

MINHASH_DEDUP = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) AS sizes USING (doc_id)
GROUP BY doc_id, size"""

EMBEDDING_DEDUP = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98e0 END),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON reached = one)
SELECT vec_id, coalesce(n, 0) AS n_links, min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT one AS vec_id, count(*) AS n FROM links GROUP BY one) AS degrees USING (vec_id)
GROUP BY vec_id, n"""
