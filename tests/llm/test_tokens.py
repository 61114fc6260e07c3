from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.llm import byte_bpe, token_counts

LIBRARY_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = st.text(st.sampled_from("ab the ing.,  \n\t\x00\x1c\x85▁éñ漢😀01²ﬁ'sre"), max_size=30)


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(token_counts.read_model())


@pytest.fixture(scope="module")
def coder():
    import tiktoken

    found = byte_bpe.ByteBpe(token_counts.read_model(name=byte_bpe.RANK_FILE))
    found.reference = tiktoken.Encoding("all", pat_str=LIBRARY_PATTERN, mergeable_ranks=found.ranks, special_tokens={})
    return found


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_every_prefix_has_the_count_that_the_library_gives(counter, text):
    assert counter.count([text])[0].tolist() == [len(counter.model.encode(text[:end])) for end in range(1, len(text) + 1)]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_ids_match_the_library_and_decode_to_the_text(coder, text):
    (ids,) = coder.encode([text])
    assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == coder.reference.encode_ordinary(text)
    assert coder.decode([ids]) == [text.encode()]


def test_counts_of_odd_documents(documents, odd_rows, counter):
    table = token_counts.prefix_tokens(documents(odd_rows), token_counts.read_model())
    rows = table.select("doc_id", "n_bytes", token_counts.token_count("prefix_tokens"), token_counts.fitting_chars("prefix_tokens", 5)).collect()
    assert len(rows) == len(odd_rows)
    found = {(row[0], *row[1:]) for row in rows}
    for doc_id, text in odd_rows:
        text = text or ""
        fits = max([end for end in range(min(len(text), 100) + 1) if len(counter.model.encode(text[:end])) <= 5], default=0)
        assert (doc_id, len(text.encode()), len(counter.model.encode(text)), fits) in found


def test_round_trip_of_odd_documents(documents, odd_rows, coder):
    ranks = token_counts.read_model(name=byte_bpe.RANK_FILE)
    rows = byte_bpe.round_trip(documents(odd_rows), ranks).select("doc_id", F.sha2("decoded", 256), F.octet_length("token_ids") / 4).collect()
    want = sorted((str(i), hashlib.sha256((t or "").encode()).hexdigest(), len(coder.reference.encode_ordinary(t or ""))) for i, t in odd_rows)
    assert sorted((str(i), digest, int(n)) for i, digest, n in rows) == want
    apart = byte_bpe.decode(byte_bpe.encode(documents(odd_rows), ranks), ranks)
    assert sorted(bytes(row.decoded) for row in apart.collect()) == sorted((t or "").encode() for _, t in odd_rows)


def test_empty_tables_give_no_rows(documents):
    assert token_counts.prefix_tokens(documents([]), token_counts.read_model()).count() == 0
    assert byte_bpe.encode(documents([]), token_counts.read_model(name=byte_bpe.RANK_FILE)).count() == 0
