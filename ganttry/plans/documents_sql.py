"""DuckDB reference implementations of the document queries expressible in SQL, used by the tests."""

DOC_TYPE_CODES = """
SELECT (row_number() OVER (ORDER BY doc_type) - 1)::INTEGER AS type_code, doc_type,
    count(*) AS row_count
FROM doc_register WHERE file_name IS NOT NULL AND doc_type IS NOT NULL GROUP BY doc_type"""

DOC_FILING_REPORT = """
WITH used AS (SELECT * FROM doc_register WHERE doc_type IS NOT NULL AND filed_type IS NOT NULL),
truths AS (
    SELECT doc_type AS label, count(*) AS support, avg((doc_type = filed_type)::INTEGER) AS recall
    FROM used GROUP BY doc_type),
guesses AS (
    SELECT filed_type AS label, avg((doc_type = filed_type)::INTEGER) AS share_right
    FROM used GROUP BY filed_type),
classes AS (
    SELECT 'class' AS row_kind, label,
        coalesce(share_right, 0) AS precision_score, coalesce(recall, 0) AS recall_score,
        coalesce(2 * share_right * recall / nullif(share_right + recall, 0), 0) AS f1_score,
        coalesce(support, 0) AS support
    FROM truths FULL JOIN guesses USING (label)),
overall AS (SELECT avg((doc_type = filed_type)::INTEGER) AS hits, count(*) AS support FROM used)
SELECT * FROM classes
UNION ALL SELECT 'accuracy', '', hits, hits, hits, support FROM overall
UNION ALL
SELECT 'macro avg', '', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted avg', '', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
    sum(support)::BIGINT
FROM classes"""
