"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

A byte-pair encoding has a useful property: cut it between two tokens, and each
part is the encoding of its own text. So a text's token count follows from a
shorter prefix, by dynamic programming over its characters:

    count(prefix) = count(prefix without its last token) + 1

The last token is the one vocabulary piece that ends the prefix and may stand
after the last token before it; whether two pieces may stand side by side is
asked of the model once per pair. Pieces never cross from one word into the
next, so the work is done once per distinct word and added up over the text.

The table answers later questions without encoding again: how many tokens do
the first k characters take, and how many characters fit into a budget.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.scratch import field_type

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 300_000
SLICE_CHARS = 1_500_000


class PrefixCounter:
    """Changes of the token count from each prefix of a word to the next, for one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        n = len(self.model)
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i)
        self.pieces = {self.model.id_to_piece(i): i for i in range(n) if not special(i)}
        self.names = {i: piece for piece, i in self.pieces.items()}
        # Lengths of the pieces that end in the same two characters, so that few are tried at each place.
        lengths: dict[str, set[int]] = {}
        for piece in self.pieces:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {end: tuple(sorted(found)) for end, found in lengths.items()}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.pieces):
            raise ValueError("the model has pieces that cross words")
        # Letters also part from the punctuation after them, unless a piece joins the two.
        joined = any(re.search(r"[^\W\d_²³][.,:;!?]", piece) for piece in self.pieces)
        letters = "" if joined else rf"{SPACE}*[^\W\d_²³]+(?![^.,:;!?{SPACE}\n])|"
        self.split = re.compile(rf"{letters}{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the model keeps these two pieces apart when their texts stand side by side."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) > 500_000:
                self.neighbours.clear()
            # The line feed keeps the space that the model puts before a text away from the pair.
            text = "\n" + (self.names[left] + self.names[right]).replace(SPACE, " ")
            known = self.neighbours[left, right] = self.model.encode(text)[2:] == [left, right]
        return known

    def learn(self, words: Iterable[str]) -> None:
        """Fill the table for new words. In sorted order each word goes on from what it shares with the last."""
        pieces, lengths, known, may_follow = self.pieces.get, self.lengths.get, self.neighbours.get, self.may_follow
        before, counts, lasts, steps = "", [0], [-1], array("h")
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del counts[shared + 1 :], lasts[shared + 1 :], steps[shared:]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths(word[end - 2 : end] if end > 1 else word[0], (1,)):
                    start = end - length
                    if start >= 0 and (piece := pieces(word[start:end])) is not None:
                        last = lasts[start]
                        if last < 0 or ((fits := known((last, piece))) is None and may_follow(last, piece)) or fits:
                            count = counts[start] + 1
                            break
                else:  # no piece has this character: one token for each of its bytes
                    piece, count = -1, counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
                steps.append(count - counts[end - 1])
                counts.append(count)
                lasts.append(piece)
            self.words[word] = steps.tobytes()
            before = word

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the token count of its first 1, 2, ... characters."""
        split = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        self.learn(set().union(*split) - self.words.keys())
        steps = (np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i2") for words in split)
        return [np.cumsum(step, dtype=np.int32)[1:] for step in steps]


_counters: dict[int, PrefixCounter] = {}


def _counter(model: bytes) -> PrefixCounter:
    """One counter for each worker process, so that later tasks find its words."""
    key = hash(model)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(model)
    return _counters[key]


def slices(lengths: Iterable[int], most: int) -> Iterator[slice]:
    """Consecutive slices of rows, each of about ``most`` characters, or of one longer row."""
    start = total = at = 0
    for at, length in enumerate(lengths, 1):
        total += length
        if total >= most:
            yield slice(start, at)
            start, total = at, 0
    if start < at:
        yield slice(start, at)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A vocabulary file's content, from ``folder`` or else the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def prefix_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8) and ``prefix_tokens``.

    Element k of ``prefix_tokens`` is the exact token count of the first k characters (code points), as
    the library gives it for that text alone, without begin or end tokens. A NULL text counts as empty:
    no bytes, no elements. Other columns of ``docs`` are not carried. Rows stay as they are: repeated
    documents, and documents without a key, each keep their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            column = batch.column(1).fill_null("")
            n_bytes = pc.binary_length(column).cast(pa.int64())
            for part in slices(n_bytes.to_pylist(), SLICE_CHARS):
                size = part.stop - part.start
                counts = counter.count(column.slice(part.start, size).to_pylist())
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(counts, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, size), n_bytes.slice(part.start, size), lists],
                    ["key", "n_bytes", "prefix_tokens"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {field_type(docs, key)}, n_bytes long, prefix_tokens array<int>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def token_count(prefix_tokens: str | Column) -> Column:
    """Tokens of the whole text."""
    column = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return F.when(F.size(column) > 0, F.element_at(column, -1)).otherwise(0).cast("long")


def fitting_chars(prefix_tokens: str | Column, budget: int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    column = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    longest = F.array_max(F.transform(column, lambda count, at: F.when(count <= budget, at + 1)))
    # Most texts fit whole, which the last element tells.
    return F.when(token_count(column) <= budget, F.size(column)).otherwise(F.coalesce(longest, F.lit(0))).cast("long")
