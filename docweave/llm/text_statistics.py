"""Counts that describe a text, taken in one pass: the input of the quality rules and the quality classifier."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"

COUNTS = (
    "n_words",  # runs of characters other than space, tab, line feed, vertical tab, form feed and return
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in windows of three words that the text has twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_capitals",  # A to Z
    "n_digits",  # 0 to 9
    "n_marks",  # other ASCII punctuation
)


def count_text(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one text in UTF-8."""
    words = text.split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = np.zeros(n, bool)
        at = np.array([i for i, window in enumerate(windows) if times[window] > 1])
        for offset in range(3):
            covered[at + offset] = True
        repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    bare = text.translate(None, WHITE)
    count = lambda chars: len(bare) - len(bare.translate(None, chars))
    return (
        n,
        len(bare) if bare.isascii() else len(bare.decode("utf-8", "replace")),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(set(words)),
        count(CAPITALS),
        count(DIGITS),
        count(MARKS),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def _count(texts: pa.Array) -> pa.Array:
    rows = [count_text(text) for text in texts.fill_null(b"").to_pylist()]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS), COUNTS)


# Taken once for each row, however many columns are derived from it.
_count = _count.asNondeterministic()


def text_statistics(text: str | Column) -> Column:
    """A struct of COUNTS; a NULL text has none of anything."""
    return _count((F.col(text) if isinstance(text, str) else text).cast("binary"))


def ratios(counts: str) -> dict[str, Column]:
    """Statistics of a struct of COUNTS that don't grow with the text's length. All are 0 for a text without words."""
    of = lambda name: F.col(f"{counts}.{name}").cast("double")
    share = lambda part, whole: F.coalesce(F.try_divide(of(part), of(whole)), F.lit(0.0))
    return {
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "distinct_share": share("n_distinct_words", "n_words"),
        "line_words": F.log1p(share("n_words", "n_lines")),
        "length": F.log1p(of("n_words")),
    }
