"""DuckDB SQL reference implementations of the word queries, used as test oracles."""

_SENTENCES = r"""
cut AS (
    SELECT risk_id, regions, regexp_extract_all(
        regexp_replace(risk_description, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
        '(?s).*?[.!?][ \t\r\n]+|.+') AS pieces
    FROM risks),
sentences AS (
    SELECT risk_id, regions, (generate_subscripts(pieces, 1) - 1)::INTEGER AS sent_no,
        regexp_replace(unnest(pieces), '[ \t\r\n]+$', '') AS sentence
    FROM cut)"""

_WORDS = rf"""{_SENTENCES},
tokenised AS (
    SELECT risk_id, regions, sent_no, regexp_extract_all(lower(regexp_replace(
        replace(replace(sentence, '<p>', ''), '</p>', ''),
        '[-=+#/?:^$@*"※~&%ㆍ!』|…》().,\n\r0-9]', '', 'g')), '[\pL\pM\pN_]+') AS tokens
    FROM sentences),
content AS (
    SELECT risk_id, regions, sent_no, list(word ORDER BY place) AS words
    FROM (SELECT *, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM tokenised)
    WHERE length(word) > 3 AND word NOT IN ('must', 'would', 'might')
        AND word NOT IN (SELECT word FROM lexicon WHERE stop_word)
    GROUP BY risk_id, regions, sent_no HAVING count(*) > 1)"""

_PAIRS = f"""{_WORDS},
leaders AS (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM content),
steps AS (SELECT *, unnest(range(1, least(len(words), 3))) AS step FROM leaders),
pairs AS (
    SELECT risk_id, regions, [risk_id, sent_no, place, step] AS moment,
        words[place] AS first_word, words[place + step] AS second_word,
        least(first_word, second_word) AS src, greatest(first_word, second_word) AS dst
    FROM steps)"""

_GRAPH = f"""{_PAIRS},
directions AS (
    SELECT src, dst, count(*) AS seen, max(moment) AS latest FROM pairs
    GROUP BY src, dst, first_word),
edges AS (SELECT src, dst, last(seen ORDER BY latest) AS weight FROM directions GROUP BY src, dst),
degrees AS (
    SELECT word, count(*) AS degree FROM (SELECT unnest([src, dst]) AS word FROM edges)
    GROUP BY word),
strong AS (SELECT * FROM degrees WHERE degree >= 10),
kept AS (
    SELECT * FROM edges
    WHERE src IN (SELECT word FROM strong) AND dst IN (SELECT word FROM strong))"""

_REGION_GRAPHS = f"""{_PAIRS},
edges AS (
    SELECT regions, src, dst, count(*) AS weight FROM pairs WHERE regions IS NOT NULL GROUP BY ALL),
degrees AS (
    SELECT regions, word, count(*) AS degree
    FROM (SELECT regions, unnest([src, dst]) AS word FROM edges) GROUP BY ALL)"""

RISK_SENTENCES = f"WITH {_SENTENCES} SELECT risk_id, sent_no, sentence FROM sentences"

RISK_CONTENT_WORDS = f"WITH {_WORDS} SELECT risk_id, sent_no, words FROM content"

RISK_VOCABULARY = f"""
WITH {_WORDS}
SELECT word, count(*) AS occurrences, count(DISTINCT risk_id) AS risk_count,
    min(risk_id) AS first_risk_id
FROM (SELECT risk_id, unnest(words) AS word FROM content) GROUP BY word"""

WORD_PAIR_COUNTS = f"""
WITH {_PAIRS} SELECT first_word, second_word, count(*) AS pair_count FROM pairs GROUP BY ALL"""

WORD_PAIR_STREAM = f"""
WITH {_PAIRS}
SELECT src, dst, count(*) AS weight, max(risk_id) AS last_risk_id FROM pairs GROUP BY ALL"""

WORD_GRAPH_EDGES = (
    f"WITH {_GRAPH} SELECT src, dst, weight, 2 * weight AS width FROM kept"
)

WORD_GRAPH_NODES = f"""
WITH {_GRAPH}
SELECT strong.word, degree AS full_degree, count(ends.word) AS kept_degree,
    10 * count(ends.word) AS node_size
FROM strong LEFT JOIN (SELECT unnest([src, dst]) AS word FROM kept) ends ON ends.word = strong.word
GROUP BY strong.word, degree"""

WORD_DEGREES = f"""
WITH {_GRAPH}
SELECT word, degree, row_number() OVER (ORDER BY degree, word) AS place FROM degrees"""

WORD_GRAPH_BY_REGION = f"""
WITH {_REGION_GRAPHS}
SELECT e.* FROM edges e
JOIN degrees a ON a.regions = e.regions AND a.word = e.src AND a.degree >= 10
JOIN degrees b ON b.regions = e.regions AND b.word = e.dst AND b.degree >= 10"""

REGION_TOP_WORDS = f"""
WITH {_REGION_GRAPHS}
SELECT regions,
    (row_number() OVER (PARTITION BY regions ORDER BY degree DESC, word))::INTEGER AS place,
    word, degree
FROM degrees QUALIFY place <= 20"""
