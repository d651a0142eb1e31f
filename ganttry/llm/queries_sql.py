"""DuckDB SQL equivalents of the corpus queries, where expressible, used as references in tests."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT src, dst
    FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""
