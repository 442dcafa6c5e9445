"""Vector codes against the same rounds in plain Python integers."""

import math
import random
from hashlib import sha256

import numpy as np

from loadwright.llm.vector_codes import Codebook, vector_codes, vector_codes_query

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks, computed vector by vector."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows]
    size = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * size : (p + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    first = sorted(dict(kept).items())[:entries]
    books = [[cut(v, p) for _, v in first] for p in range(8)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        for p in range(8):
            members = [[] for _ in books[p]]
            for _, v in kept:
                members[nearest(v, p)].append(cut(v, p))
            books[p] = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else old for m, old in zip(members, books[p], strict=True)]
    codes = []
    for i, v in kept:
        own = [nearest(v, p) for p in range(8)]
        codes.append((i, bytes(own).hex(), sum(far(cut(v, p), books[p][e]) for p, e in enumerate(own))))
    return codes, books


def test_matches_plain_rounds(spark, tmp_path):
    rng = random.Random(1)
    single = lambda: float(np.float32(rng.choice([rng.gauss(0, 0.3), 0.25, -0.25])))
    good = [(i, [single() for _ in range(24)]) for i in rng.sample(range(1000), 300)]
    good += [good[5], (good[7][0], good[7][1])]  # repeated rows
    labels = [rng.choice([0, 0, 1, None]) for _ in good]
    rows = [(i, v, label, "clash") for (i, v), label in zip(good, labels, strict=True)]
    odd = [None, [None] * 24, [float("nan")] + [0.0] * 23, [0.0] * 23 + [float("inf")]]
    rows += [(-1 - k, v, 0, "x") for k, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes_query(spark, str(tmp_path)).collect()
    codes, books = plain(good)
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted(codes)
    by_label = {x: sum(c[2] for c, own in zip(codes, labels, strict=True) if own == x) for x in labels}
    assert sorted((r.vec_id, r.label_error) for r in got) == sorted((i, by_label[x]) for (i, _), x in zip(good, labels, strict=True))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got} == {sha256(text.encode()).hexdigest()}


def test_nearest_is_exact_with_ties():
    rng = np.random.default_rng(2)
    for _ in range(50):
        entries = rng.integers(-4, 5, (rng.integers(1, 65), 3)) * rng.choice([1, 1 << 20])
        parts = rng.integers(-6, 7, (40, 3)) * rng.choice([1, 1 << 20])
        distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, best = Codebook(entries).nearest(parts)
        assert (entry == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_odd_tables(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).codes.collect() == []
    few = vector_codes(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [], 0, ""), (None, [1e30] * 9, 0, "")], SCHEMA))
    got = {r.vec_id: r for r in few.codes.collect()}
    assert set(got) == {1, 2, None} and got[2].error >= 0
    assert few.decoded(got[1].code).shape == (16,)
