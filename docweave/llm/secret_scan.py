"""Secrets in texts: known formats, and strings that look random.

Keys and passwords are made by random generators, while identifiers are made of
words. Two Markov models tell them apart, each over pairs of neighbouring
characters: one trained on values that the known formats find, one on ordinary
text. A long word, or a part of it between separators, is a secret if the first
model finds it clearly likelier.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    rb"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    rb"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
# Strings that may be random: letters, digits and the other characters of base64 and its variant for URLs.
MIN_LENGTH = 20
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{%d,}" % MIN_LENGTH)
SEPARATORS = list(b"+/_-")

# Letters and digits by number. 0 is any other character: it parts the words of an identifier like those of a text.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
N = len(ALPHABET) + 1
NUMBER = np.zeros(256, np.int64)
NUMBER[list(ALPHABET)] = range(1, N)
PRIOR = 20.0  # the weight of single characters' shares beside the counts of pairs, so that no pair is impossible
# Mean log-likelihood ratio for each pair of characters, in nats, from which a string counts as random.
MIN_RATIO = 2.0


def known_secrets(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, end, kind, start of the value) of every match of a known format, in bytes.

    An assignment needs a value of 8 characters, an access key 16 characters and a hexadecimal string 32.
    """
    found = [(m.start(), m.end(), 0, m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), 1, m.start()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), 2, m.start()) for m in HEX.finditer(text)]


def pair_counts(text: bytes) -> np.ndarray:
    numbers = NUMBER[np.frombuffer(b" " + text + b" ", np.uint8)]
    return np.bincount(numbers[:-1] * N + numbers[1:], minlength=N * N)


def labelled_pairs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of character pairs over all documents: (secret, pair, n), one row per pair.

    Values of known formats are the sample of secrets. The sample of ordinary writing is each text without
    the long strings that are to be judged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, N * N), np.int64)
        for batch in batches:
            for value in batch.column(0).fill_null(b"").to_pylist():
                rest = CANDIDATE.sub(b" ", value)
                for at in range(0, len(rest), 100_000):
                    total[0] += pair_counts(rest[at : at + 100_000])
                for _, end, _, start in known_secrets(value):
                    total[1] += pair_counts(value[start:end])
        secret, pair = np.nonzero(total)
        columns = [pa.array(secret == 1), pa.array(pair, pa.int64()), pa.array(total[secret, pair], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["secret", "pair", "n"])

    pairs = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "secret boolean, pair long, n long")
    return pairs.groupBy("secret", "pair").agg(F.sum("n").alias("n"))


def train(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of every character pair, from labelled counts as ``labelled_pairs`` gives them.

    The table has at most two rows for each of the alphabet's pairs, whatever the corpus. Without samples all
    pairs are equally likely in both models, and no string counts as random.
    """
    counts = np.zeros((2, N * N))
    for secret, pair, n in samples.select("secret", "pair", "n").collect():
        counts[int(secret), pair] += max(n, 0)
    counts = counts.reshape(2, N, N)
    single = counts.sum(axis=1, keepdims=True) + 1
    chances = (counts + PRIOR * single / single.sum(axis=2, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + PRIOR)
    # Secrets of formats that the sample lacks may have any character after any other.
    chances[1] = (chances[1] + 1 / N) / 2
    return np.log(chances[1] / chances[0]).astype(np.float32)


def random_parts(value: bytes, model: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of what looks random in a candidate: all of it, or else stretches between separators.

    A stretch has MIN_LENGTH characters and a mean ratio of MIN_RATIO. Neighbouring parts that are likelier in a
    secret than in ordinary text belong to it, since keys may hold separators themselves.
    """
    codes = np.frombuffer(value, np.uint8)
    numbers = NUMBER[codes]
    ratios = model[numbers[:-1], numbers[1:]].astype(np.float64)
    if ratios.mean() >= MIN_RATIO:
        return [(0, len(value))]
    parted = np.flatnonzero(np.isin(codes, SEPARATORS))
    starts, ends = np.append(0, parted + 1).tolist(), np.append(parted, len(value)).tolist()
    total = np.append(0, np.cumsum(ratios))
    # A stretch's mean reaches MIN_RATIO if its excess has not fallen from its first character to its last.
    excess = (total - MIN_RATIO * np.arange(len(total))).tolist()
    found, free, lowest, at = [], 0, None, 0
    for last, end in enumerate(ends):
        while at <= last and starts[at] <= end - MIN_LENGTH:
            if at >= free and (lowest is None or excess[starts[at]] < excess[starts[lowest]]):
                lowest = at
            at += 1
        if lowest is None or last < free or excess[end - 1] < excess[starts[lowest]]:
            continue
        first, after = lowest, last + 1
        while first > free and total[starts[first]] > total[starts[first - 1]]:
            first -= 1
        while after < len(ends) and total[max(ends[after] - 1, 0)] > total[ends[after - 1] - 1]:
            after += 1
        found.append((starts[first], ends[after - 1]))
        free, lowest, at = after, None, max(at, after)
    return found


def _byte_spans(text: bytes, model: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind) of each secret, by start and then by kind.

    A random string is reported only where no known format overlaps it.
    """
    found = sorted((start, end, kind) for start, end, kind, _ in known_secrets(text))
    starts = [start for start, _, _ in found]
    reached = list(accumulate((end for _, end, _ in found), max))
    for m in CANDIDATE.finditer(text):
        for a, b in random_parts(m[0], model):
            a, b = m.start() + a, m.start() + b
            before = bisect_left(starts, b)
            if not before or reached[before - 1] <= a:
                found.append((a, b, 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


def find_secrets(text: bytes, model: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind) of each secret, in code points, by start and then by kind."""
    found = _byte_spans(text, model)
    if not found or text.isascii():
        return found
    # Every character has one byte that doesn't continue another. They are counted once, from place to place.
    begins, chars, last = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80, {0: 0}, 0
    for at in sorted({at for start, end, _ in found for at in (start, end)}):
        chars[at] = chars[last] + int(np.count_nonzero(begins[last:at]))
        last = at
    return [(chars[start], chars[end], kind) for start, end, kind in found]


def masked_text(text: bytes, model: np.ndarray, mask: bytes) -> bytes:
    """The text with ``mask`` in the place of each secret, overlapping ones as one."""
    pieces, done = [], 0
    for start, end, _ in _byte_spans(text, model):
        if start >= done:
            pieces += [text[done:start], mask]
        done = max(done, end)
    return b"".join([*pieces, text[done:]])


def secret_spans(text: str, model: np.ndarray) -> Column:
    """An array of (start, end, kind) structs; a NULL text has none. Positions are code points, ends exclusive."""
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf(T.ArrayType(span))
    def run(texts: pa.Array) -> pa.Array:
        rows = (find_secrets(value, model) for value in texts.fill_null(b"").to_pylist())
        return pa.array([[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in row] for row in rows], kind)

    return run.asNondeterministic()(F.col(text).cast("binary"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``found``, the spans of its secrets. Repeated documents each have a row."""
    return docs.select("doc_id", secret_spans("text", train(labelled_pairs(docs))).alias("found"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mask``; ``n_chars``, if there is one, follows the new text.

    Overlapping secrets are masked as one. Documents without secrets, and NULL texts, stay as they are.
    """
    model = train(labelled_pairs(docs))

    @F.arrow_udf(T.StringType())
    def run(texts: pa.Array) -> pa.Array:
        clean = [None if value is None else masked_text(value, model, mask.encode()) for value in texts.to_pylist()]
        return pa.array(clean, pa.binary()).cast(pa.string())

    redacted = docs.withColumn("text", run.asNondeterministic()(F.col("text").cast("binary")))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
