"""Exact copies against grouping by the text itself, with and without fingerprint collisions."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from loadwright.llm import exact_copies as module
from loadwright.llm.exact_copies import BASES, PRIMES, Fingerprints, combined, exact_copies, without_copies


def polynomial(data, base, prime):
    value = 0
    for byte in data:
        value = (value * base + byte) % prime
    return value


def test_fingerprints_of_parts_combine(monkeypatch):
    monkeypatch.setattr(module, "SLICE_BYTES", 3000)
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 256, n).astype(np.uint8).tobytes() for n in (0, 1, 5, 1023, 1024, 1025, 2999, 3001, 9000, 0, 7)]
    got = Fingerprints().of(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]))
    for text, value in zip(texts, got.tolist(), strict=True):
        assert value == polynomial(text, BASES[0], PRIMES[0]) << 31 | polynomial(text, BASES[1], PRIMES[1])
    left, right = (polynomial(t, BASES[1], PRIMES[1]) for t in (texts[3], texts[6]))
    assert combined(left, right, 2999, 1) == polynomial(texts[3] + texts[6], BASES[1], PRIMES[1])


def rows():
    rng = random.Random(2)
    pool = [None, "", " ", "a", "b", "é" * 9000, "é" * 8999 + "e", "x" * 30_000, "x" * 29_999 + "y", "A", "a ", "a\n"]
    pool += ["".join(rng.choice("ab") for _ in range(5)) for _ in range(40)]
    own = [(i, rng.choice(pool), "clash", i) for i in rng.sample(range(10_000), 400)]
    return own + [(20_000 + i, "hot", "x", 0) for i in range(300)] + [own[3], (None, "hot", "x", 0), (None, "alone", "x", 0), (own[4][0], "other", "x", 0)]


@pytest.mark.parametrize("primes", [PRIMES, (2, 3)])  # with the small primes most groups hold different texts
def test_matches_grouping_by_text(spark, primes):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, print string, n long").repartition(3)
    got = exact_copies(docs, primes=primes).collect()
    ids = defaultdict(list)
    for doc_id, text, *_ in data:
        ids[text or ""].append(doc_id)
    keep = {t: max((i for i in own if i is not None), default=None) for t, own in ids.items()}
    digest = lambda t: sha256((t or "").encode()).hexdigest()
    key = lambda r: tuple((x is None, x) for x in r)
    wanted = [(i, keep[t or ""], len(ids[t or ""]), digest(t)) for i, t, *_ in data]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=key) == sorted(wanted, key=key)
    stays = [(r.doc_id, r.text_sha256) for r in got if r.kept]
    assert sorted(stays, key=key) == sorted(((i, digest(t)) for t, i in keep.items()), key=key)


def test_one_row_of_each_text_stays(spark):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, print string, n long")
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted({t or "" for _, t, *_ in data})


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
