"""Byte-level BPE with DuckDB inside each Spark partition.

A text is cut by the split pattern, and each piece starts as one row per byte.
A recursive query joins neighbouring rows to the merge table, contracts in every
piece the leftmost pair of minimum rank, and repeats until no piece has a pair
left. Pieces recur all the time, so a partition contracts each one once. Decoding
joins token rows to the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.scratch import field_type
from docweave.llm.token_counts import slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# How a text is cut before any merge; white space is Unicode's, without the separators U+001C to U+001F.
SPACES = "\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^S\p{L}\p{N}]+|[S]+(?![^S])|[S]+".replace("S", SPACES)
)
SLICE_CHARS = 1_000_000
KEPT_PIECES = 600_000
QUERY_BYTES = 250_000
# The recursion's work grows with the square of a piece's length. Longer pieces go to the tiktoken library.
LONGEST_PIECE = 1_000

# A row is a token at a place: g holds the piece's number in its upper and the place in its lower 16 bits.
# k packs a pair's rank, its place and the next token's place, so that its minimum is the pair to contract.
CONTRACT = """
with recursive tokens(g, token, done) as (
  select g, token, false from start
  union all
  (with pairs as (
     select g, token, lead(token) over (order by g) as next_token, lead(g) over (order by g) as next_g
     from tokens where not done),
   best as (
     select g >> 16 as piece, min((m.rank << 32) | ((g & 65535) << 16) | (next_g & 65535)) as k
     from pairs join merges m on m.pair = (token << 32) | next_token
     where g >> 16 = next_g >> 16 group by all)
   select g, case when (g & 65535) = (k >> 16) & 65535 then k >> 32 else token end, k is null
   from pairs left join best on piece = g >> 16
   where k is null or (g & 65535) <> (k & 65535)))
select g >> 16 as piece, token from tokens where done order by g
"""

DECODE = """
select text, string_agg(chars, '' order by place) as chars
from ids join vocabulary using (token) group by text order by text
"""


class ByteBpe:
    """Encoder and decoder for one table of token ranks (lines of a base64 token and its rank)."""

    def __init__(self, ranks: bytes):
        import duckdb
        import regex

        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.find = regex.compile(PATTERN).findall
        self.unsafe_space = regex.compile(f" [{SPACES}]").search
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        known = self.ranks.get
        merges = [
            (a << 32 | b, rank)
            for token, rank in self.ranks.items()
            for at in range(1, len(token))
            if (a := known(token[:at])) is not None and (b := known(token[at:])) is not None
        ]
        pair, rank = np.array(merges, np.int64).reshape(-1, 2).T
        self._table("merges", pair=pair, rank=rank)
        # DuckDB joins strings, not binary values: a byte becomes the character of its number plus 256.
        chars = [token.decode("latin-1").translate(TO_CHARS) for token in self.ranks]
        self._table("vocabulary", token=np.array([*self.ranks.values()], np.int32), chars=pa.array(chars))

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as from given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def _contract(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        lengths = np.array([len(piece) for piece in pieces])
        owner = np.repeat(np.arange(len(pieces)), lengths)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found = self._query(CONTRACT, "start", g=owner << 16 | place, token=self.bytes[np.frombuffer(b"".join(pieces), np.uint8)])
        ids = found["token"].to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found["piece"].to_numpy(), minlength=len(pieces)))
        return (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))

    def _long(self, piece: bytes) -> bytes:
        from tiktoken import Encoding

        if not hasattr(self, "library"):
            self.library = Encoding("ranks", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})
        return np.array(self.library._encode_single_piece(piece), "<u4").tobytes()

    def _learn_pieces(self, pieces: set[str]) -> None:
        rest, size = [], 0
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            rank = self.ranks.get(raw)
            if rank is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            elif len(raw) > LONGEST_PIECE:
                self.pieces[piece] = self._long(raw)
            else:
                rest.append((piece, raw))
                size += len(raw)
                if size >= QUERY_BYTES:
                    self.pieces.update(zip([piece for piece, _ in rest], self._contract([raw for _, raw in rest])))
                    rest, size = [], 0
        if rest:
            self.pieces.update(zip([piece for piece, _ in rest], self._contract([raw for _, raw in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text. A single space before a character that isn't white space always begins a
        piece, so words are looked up with the space before them, and only new words are cut by the pattern."""
        split: list[list[str]] = []
        for text in texts:
            if self.unsafe_space(text):
                split.append(self.find(text))
            else:
                split.append(text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.find(text))
        if len(self.words) > KEPT_PIECES or len(self.pieces) > KEPT_PIECES:
            self.words.clear()
            self.pieces.clear()
        new = {word: self.find(word) for word in set().union(*split) - self.words.keys()}
        self._learn_pieces(set(chain.from_iterable(new.values())) - self.pieces.keys())
        ids = self.pieces.__getitem__
        for word, pieces in new.items():
            self.words[word] = b"".join(map(ids, pieces))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        tokens = np.frombuffer(b"".join(ids), "<i4")
        text = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) // 4 for x in ids])
        found = self._query(DECODE, "ids", text=text, place=np.arange(len(tokens), dtype=np.int32), token=tokens)
        decoded = [b""] * len(ids)
        for at, chars in zip(found["text"].to_pylist(), found["chars"].to_pylist()):
            # The lower half of each character's 16 bits is the byte.
            decoded[at] = chars.encode("utf-16-le")[::2]
        return decoded


TO_CHARS = {byte: byte + 256 for byte in range(256)}

_coders: dict[int, ByteBpe] = {}


def _coder(ranks: bytes) -> ByteBpe:
    """One coder for each worker process, so that later tasks find its pieces."""
    key = hash(ranks)
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(ranks)
    return _coders[key]


def _keyed(df: DataFrame, key: str, value: str, run, schema: str) -> DataFrame:
    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value"))
    return rows.mapInArrow(run, f"key {field_type(df, key)}, {schema}").withColumnRenamed("key", key)


def _encoded(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[pa.Array, list[bytes]]]:
    coder = _coder(ranks)
    for batch in batches:
        texts = batch.column(1).fill_null("")
        for part in slices(pc.binary_length(texts).to_pylist(), SLICE_CHARS):
            size = part.stop - part.start
            yield batch.column(0).slice(part.start, size), coder.encode(texts.slice(part.start, size).to_pylist())


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``token_ids``, little-endian unsigned 32-bit integers.

    A NULL text counts as empty and has no tokens. Special tokens are never used: their strings are
    ordinary text. Other columns are not carried, and repeated documents each keep their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _encoded(batches, ranks):
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], ["key", "token_ids"])

    return _keyed(docs, key, text, run, "token_ids binary")


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """The bytes of each row's token ids, as ``decoded``. NULL ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            ids = batch.column(1).fill_null(b"")
            for part in slices(pc.binary_length(ids).to_pylist(), SLICE_CHARS):
                size = part.stop - part.start
                texts = coder.decode(ids.slice(part.start, size).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, size), pa.array(texts, pa.binary())], ["key", "decoded"])

    return _keyed(encoded, key, token_ids, run, "decoded binary")


def round_trip(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``token_ids`` and what they decode to, ``decoded``, from one pass over the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _encoded(batches, ranks):
            columns = [keys, pa.array(ids, pa.binary()), pa.array(_coder(ranks).decode(ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "token_ids", "decoded"])

    return _keyed(docs, key, text, run, "token_ids binary, decoded binary")
