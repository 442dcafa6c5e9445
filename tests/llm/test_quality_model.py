"""The quality classifier on held-out rows, and its parts against plain definitions."""

import random

import numpy as np

from loadwright.llm.quality_model import accepted, isotonic, quality_scores


def made_up(n):
    """Made-up documents: sentences, or the same words shouted, repeated or strewn with symbols."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        good = rng.random() < 0.6
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "###" for w in words], [w for w in words[:9] for _ in range(9)]])
        rows.append((i, " ".join(words) + ".", "clash"))
        labels.append((i, int(good)))
    return rows, labels


def test_learns_held_out_rows_and_keeps_odd_ones(spark):
    rows, labels = made_up(600)
    rows += [(600, None, ""), (601, "", ""), (602, "word " * 100_000, ""), (None, "some words", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stats string")
    labels_df = spark.createDataFrame([*labels, (5000, None)], "doc_id long, quality int")
    got = quality_scores(docs, labels_df).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth = dict(labels)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 100
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert accepted(docs, labels_df).columns == docs.columns


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert abs(quality_scores(docs, labels).first().score - 0.5) < 0.01
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_isotonic_levels_do_not_decrease():
    x, y = isotonic(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0.0, 0.0, 1.0, 1.0]))
    assert list(y) == [0.0, 0.5, 1.0] and list(x) == [1.0, 2.5, 4.0]
