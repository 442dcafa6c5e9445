"""Suffix arrays against sorted suffixes, and removed bytes against a brute-force search."""

import random
from hashlib import sha256

import numpy as np

from loadwright.llm import repeated_bytes
from loadwright.llm.repeated_bytes import group_of, packed, repeated_spans, unpacked, without_repeated_bytes
from loadwright.llm.suffix_array import repeats_previous, suffix_array


def test_suffix_array():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 60)), 0)
        assert list(suffix_array(text)) == sorted(range(len(text)), key=lambda i: list(text[i:]))


def test_compares_neighbours_over_the_whole_length():
    data = b"0123456789ab" * 2 + b"0123456789aX" + b"X123456789ab"
    assert list(repeats_previous(data, np.array([0, 12, 24, 36, 0]), 12)) == [False, True, False, False, False]
    assert list(repeats_previous(data, np.array([0, 12, 24]), 11)) == [False, True, True]
    assert list(repeats_previous(b"", np.array([], int), 50)) == []


def test_removes_what_an_earlier_document_has(spark):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choices("abc é", k=n))
    shared = [make(n) for n in (49, 60, 200, 400)] + ["z" * 120]
    rows = [(i, make(rng.randint(0, 90)) + rng.choice(shared) + make(rng.randint(0, 90)) + rng.choice(shared)) for i in range(80)]
    rows += [(80, None), (81, ""), (82, rows[3][1]), (83, "y" * 3000), (84, "y" * 70), (None, shared[3])]
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)} if i is not None else set()
        seen |= set(strings) if i is not None else set()
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), sha256(kept).hexdigest())
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, start string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeated_bytes(docs).collect()}
    assert got == expected
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_sorts_only_pieces_whose_anchor_is_left_in_several_documents(monkeypatch):
    sorted_bytes, sort = [], repeated_bytes.suffix_array
    monkeypatch.setattr(repeated_bytes, "suffix_array", lambda text: sorted_bytes.append(len(text)) or sort(text))
    copy, other = b"a" * 30 + b"b" * 30, b"c" * 60
    docs, anchor = np.array([3, 1, 2, 5, 1]), np.array([7, 7, 7, 9, 7])
    assert sorted(repeated_spans([copy, copy, copy, other, copy], docs, anchor)) == [(0, 0, 60), (2, 0, 60)]
    assert sorted_bytes == []
    longer = b"x" + copy
    found = list(repeated_spans([copy, longer, other], np.array([1, 2, 3]), np.array([7, 7, 9])))
    assert found == [(1, 1, 61)]
    assert sorted_bytes == [len(copy) + len(longer) + 3]


def test_rows_of_shared_anchors_do_not_grow_with_documents():
    ids, anchor = np.repeat(np.arange(0, 500_000, 100), 3), np.arange(15_000, dtype=np.uint32)
    rows = packed(group_of(ids, 16), ids, anchor)
    assert rows["key"].to_pylist() == list(range(16))
    back = unpacked(zip(*(rows[c].to_pylist() for c in ("docs", "counts", "anchors")), strict=True))
    assert sorted(zip(*back, strict=True)) == list(zip(ids, anchor, strict=True))
    assert max(map(len, rows["docs"].to_pylist())) < 2 * 8 * 5000 / 16


def test_finds_the_same_in_many_buckets_and_groups(spark, monkeypatch):
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcdé", k=90)) for _ in range(12)]
    rows = [(i * 7 - 200, "".join(rng.choices("xyz", k=rng.randint(0, 80))) + " ".join(rng.sample(shared, 2))) for i in range(90)]
    docs = spark.createDataFrame([*rows, (-200, shared[0] + "!"), (9, None)], "doc_id long, text string")
    found = sorted(without_repeated_bytes(docs).collect())
    assert sum(r.n_removed for r in found) > 5000
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 700)
    monkeypatch.setattr(repeated_bytes, "GROUPS", 5)
    assert sorted(without_repeated_bytes(docs).collect()) == found
