"""Benchmark leaks with planted edits, and the edit distance against its definition."""

import random

import numpy as np

from loadwright.llm.benchmark_leaks import benchmark_leaks, edits, without_leaks


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, text = (rng.integers(0, 4, rng.integers(1, 12)).astype(np.uint64) for _ in range(2))
        cost, start, end = edits(item, text)
        assert cost == plain_edits(list(item), list(text))
        assert cost == max(plain_edits(list(item), list(text[start:end])), 0) and start <= end


def test_finds_planted_passages(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(n)]
    items = [(i, words(rng.randint(12, 60))) for i in range(60)]
    rows, planted = [], set()
    for d in range(400):
        text = words(rng.randint(0, 300))
        if d % 2:
            i, item = rng.choice(items)
            leak = list(item)
            for _ in range(rng.randint(0, len(item) // 6)):
                at = rng.randrange(len(leak))
                leak[at : at + 1] = rng.choice([[], ["new"], ["new", leak[at]]])
            cut = rng.randint(0, len(text))
            text[cut:cut] = leak
            planted.add((d, i))
        rows.append((d, " ".join(text), "clash"))
    rows += [(400, None, ""), (401, "", ""), (402, "x " * 100_000, ""), (None, " ".join(items[0][1]), "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (99, None), (98, ""), (97, "too short")], "item_id long, text string")
    got = benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id is not None} == planted
    assert len([r for r in got if r.doc_id is None]) == 1
    assert without_leaks(docs, benchmark).count() == len(rows) - len({d for d, _ in planted})
    assert benchmark_leaks(docs.limit(0), benchmark).count() == benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_unchanged(spark):
    docs = spark.createDataFrame([(1, "so who wrote the blue book then"), (2, "who wrote a blue book"), (3, "who wrote the blue")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who wrote the blue book?".lower().strip("?")), (8, "wrote the")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks(docs, benchmark).collect()] == [(1, 7, 1, 6, 0)]
