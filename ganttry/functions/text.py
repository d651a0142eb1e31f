"""Sentence splitting, tokenization and name normalization."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    translate,
    trim,
)

from ganttry.functions.core import ColumnLike, column

WHITESPACE_CHARS = " \t\r\n"
SENTENCE_BREAK = r"(?<=[.!?])[ \t\r\n]+"
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"

# Removed from a sentence before tokenization: first paragraph tags, then line breaks,
# punctuation and digits.
NOISE_PATTERNS = ("<p>", "</p>")
NOISE_CHARACTERS = '\n\r-=+#/?:^$@*"※~&%ㆍ!』|…》().,0123456789'

# Punctuation and digits that separate the words of a file name.
FILE_NAME_SEPARATORS = r"""[-=+%^,#&_/?:.@*"※~ㆍ!』‘|()\[\]`'…》”“’·0-9]"""

# Replacements applied in order to turn a header into an SQL column name.
SQL_NAME_REPLACEMENTS = (
    (" ", "_"),
    ("(", ""),
    (")", ""),
    (".", ""),
    ("/", ""),
    ("-", "_"),
    ("__", "_"),
)


def sentences(text: ColumnLike) -> Column:
    """Split `text` into trimmed, non-empty sentences on whitespace that follows '.', '!' or '?'."""
    return array_remove(
        split(btrim(column(text), lit(WHITESPACE_CHARS)), SENTENCE_BREAK), ""
    )


def strip_patterns(
    text: ColumnLike,
    patterns: Iterable[str] = NOISE_PATTERNS,
    characters: str = NOISE_CHARACTERS,
) -> Column:
    """Remove each regex in `patterns` in order, then `characters`, and lowercase the result.

    No separator is inserted, so 'cost-overrun' becomes one word. Literal patterns and single
    characters bypass regex matching, which makes removing them several times faster.
    """
    stripped = column(text)
    for pattern in patterns:
        replace_fn = replace if re.escape(pattern) == pattern else regexp_replace
        stripped = replace_fn(stripped, lit(pattern), lit(""))
    return lower(translate(stripped, characters, ""))


def tokens(text: ColumnLike, min_length: int = 1) -> Column:
    """Extract maximal runs of at least `min_length` letters, marks, numbers and underscores."""
    return regexp_extract_all(
        column(text), lit(f"{WORD_CHARACTER}{{{min_length},}}"), 0
    )


def content_words(
    text: ColumnLike, stop_words: Iterable[str] = (), min_len: int = 3
) -> Column:
    """Return tokens longer than `min_len` that are not `stop_words`, preserving order and duplicates."""
    long_tokens = tokens(text, min_len + 1)
    long_stop_words = sorted({word for word in stop_words if len(word) > min_len})
    return (
        F.filter(long_tokens, lambda word: ~word.isin(long_stop_words))
        if long_stop_words
        else long_tokens
    )


def piece_count(text: ColumnLike) -> Column:
    """Count the substrings, including empty ones, produced by splitting `text` on every space."""
    return size(split(column(text), " "))


def clean_file_name(name: ColumnLike) -> Column:
    """Normalize a file name to space-separated words, preserving case and the extension's letters."""
    spaced = regexp_replace(column(name), FILE_NAME_SEPARATORS, " ")
    return trim(regexp_replace(spaced, r"(?U)\s+", " "))


def project_name(path: ColumnLike) -> Column:
    """Return the base name of `path` without its last extension."""
    return regexp_replace(substring_index(column(path), "/", -1), r"\.[^.]*\z", "")


def sql_name(header: ColumnLike) -> Column:
    """Sanitize a header for SQL: 'Cost / Time' becomes 'Cost_Time' and 'a - b' becomes 'a__b'."""
    name = column(header)
    for old, new in SQL_NAME_REPLACEMENTS:
        name = replace(name, lit(old), lit(new))
    return name
