from __future__ import annotations

import random

import pytest
import xxhash

from docweave.llm import line_dedup, simhash


def slow_groups(codes: list[int]) -> list[int]:
    """For each fingerprint, the first that links of at most two bits lead to."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_a_bit_is_set_if_most_hashes_have_it():
    text = "One two\tTHREE two three one É"
    words = ["one", "two", "three", "two", "three", "one", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 5)
    assert simhash.fingerprint_text(text.encode()) % 2**64 == want
    assert simhash.fingerprint_text(b" \n") == 0


@pytest.mark.parametrize("largest", [200, 3])
def test_groups_match_all_pairs(spark, monkeypatch, largest):
    """Both ways of finding links, by shared blocks and by shared neighbours, give the groups of all pairs."""
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    source, codes = random.Random(7), []
    for _ in range(12):
        code = source.getrandbits(64)
        for _ in range(source.choice([1, 2, 12])):
            codes.append(code - 2**63)
            code ^= sum({1 << source.randrange(64) for _ in range(source.randint(1, 3))})
    codes = sorted(set(codes))
    found = simhash.components(simhash.links(spark.createDataFrame([(c,) for c in codes], "code long")))
    root = {row.code: row.root for row in found.collect()}
    assert [root.get(code, code) for code in codes] == [codes[g] for g in slow_groups(codes)]


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents([*odd_rows, (30, "completely different words are written here"), (31, "Completely different words are written here")])
    groups = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert groups[2] == groups[3] == 1 and groups[7] == 6 and groups[31] == 30
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id for row in kept.collect()), key=str) == sorted([1, 4, 5, 6, 8, 9, 30, None], key=str)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_later_copies_of_a_passage_go_and_their_places_are_kept(documents, odd_rows):
    passage = "Here is a passage of many words that more than one page has copied. It goes on with another sentence of some length."
    docs = documents([(10, f"First words. {passage}"), (11, f"Other words here.\n{passage.upper()}\nThe end."), (12, "A short line.\nNothing else."), (13, "A short line.\nMore.")])
    row, line = sorted(line_dedup.repeated_passages(docs).collect())
    assert (row.doc_id, row.first_doc_id) == (11, 10) and (line.doc_id, line.start, line.end, line.first_doc_id) == (13, 0, 13, 12)
    texts = {r.doc_id: r for r in line_dedup.remove_repeats(docs).collect()}
    assert f"Other words here.\n{passage.upper()}"[row.start : row.end] == passage.upper()
    assert texts[11].text == "Other words here.\n\nThe end." and texts[10].removed is None and texts[13].text == "\nMore."
    assert line_dedup.remove_repeats(documents(odd_rows)).count() == len(odd_rows)
    assert line_dedup.repeated_passages(documents([])).count() == 0


def shared_words(texts: list[str], length: int) -> list[set[int]]:
    """For each text, the numbers of the words in runs of ``length`` words that an earlier text has."""
    seen, found = set(), []
    for text in texts:
        words = text.lower().split()
        runs = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        found.append({i + k for i, run in enumerate(runs) if run in seen for k in range(length)})
        seen.update(runs)
    return found


def test_every_shared_run_of_fifty_words_is_found(documents):
    """Passages begin and end inside sentences of any length. All texts are made up of random words."""
    source = random.Random(5)
    write = lambda n, ends: " ".join(source.choice("abcdefghij") + str(source.randrange(300)) + source.choice(ends) for _ in range(n))
    texts = [write(400, ["", "", "", *[""] * 3 * (i % 9), "."]) for i in range(60)]
    for i in range(60):
        words, at = texts[i].split(), source.randrange(300)
        texts.append(f"{write(30, [''])} {' '.join(words[at : at + source.randint(50, 90)])} {write(30, [''])}")
    removed = {i: set() for i in range(len(texts))}
    for row in line_dedup.repeated_passages(documents(enumerate(texts))).collect():
        before = len(texts[row.doc_id][: row.start].split())
        removed[row.doc_id] |= set(range(before, before + row.n_words))
    shared = shared_words(texts, 50)
    assert sum(map(bool, shared)) == 60
    assert all(removed[i] & words for i, words in enumerate(shared) if words)
    assert sum(len(removed[i] & words) for i, words in enumerate(shared)) > 0.75 * sum(map(len, shared))
    assert not any(removed[i] - words for i, words in enumerate(shared))


def test_short_lines_and_texts_without_spaces_are_found(documents):
    """The texts are made up; the first two consist of sentences of one word."""
    shout = " ".join(f"{a}{b}!!" for a in "ABCDEFGHIJ" for b in "KLMNO")
    unspaced = "重复的段落在两个文档中出现并且应该被找到"
    docs = documents([(1, f"Start {shout}"), (2, f"Other {shout} end"), (3, f"甲乙丙。{unspaced}。"), (4, f"子丑寅卯。{unspaced}。辰巳午未"), (5, "}\nx"), (6, "y\n}")])
    found = {row.doc_id: row for row in line_dedup.repeated_passages(docs).collect()}
    assert sorted(found) == [2, 4, 6]
    assert found[2].n_words == 49 and (found[4].start, found[4].end) == (5, 6 + len(unspaced)) and (found[6].start, found[6].end) == (2, 3)


def test_rows_that_share_an_id_but_not_a_text_are_both_kept(documents):
    source = random.Random(8)
    a, b, c = (" ".join(source.choice("abcdefghijkl") * 3 for _ in range(60)) for _ in range(3))
    docs = documents([(1, a), (1, b), (1, b), (2, b), (3, c), (None, a)])
    kept = sorted((row.doc_id or 0, row.text) for row in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted([(0, a), (1, a), (1, b), (3, c)])
