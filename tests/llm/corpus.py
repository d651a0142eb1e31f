"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi ren tu sha vo pel din gra bo ne".split(),
    "bb": "zü schö äch pfei ung keit stru ße tz eck wä hn".split(),
    "cc": "да ни ско ра ве ту ло мы же про сть го".split(),
}

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "key set size label lines row id count score held_out window first seed text_2".split()


def generate_text(seed, words=80, lang="aa"):
    """Generate deterministic pseudo-random text from the syllables of `lang`."""
    rng = random.Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows):
    """Build a documents DataFrame from (id, text, lang) rows, or from texts with ids 0, 1, ..."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMA, rows_with_ids)


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


EDGE_CASE_ROWS = [
    (1, None, "aa"),
    (2, "", "aa"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "one", None),
    (5, "12 345 !!! $$", "bb"),
    (
        6,
        "no\N{NO-BREAK SPACE}break \x00 nul İ ẞ 😀 東京都 e\N{COMBINING ACUTE ACCENT} ▁",
        "aa",
    ),
    (7, generate_text("repeated"), "aa"),
    (7, generate_text("repeated"), "aa"),
    (7, generate_text("same id", lang="bb"), "bb"),
    (None, generate_text("no id"), "aa"),
    (None, None, None),
    (-8, generate_text("tie", lang="bb"), "bb"),
    (9, generate_text("tie", lang="bb"), "bb"),
    (10, "\n".join(generate_text(line, 40) for line in range(4500)), "aa"),
    (11, "x" * 5000, "aa"),
]
