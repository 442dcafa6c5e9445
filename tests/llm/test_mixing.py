"""The mixing quotas against a seat-by-seat count, and the words taken against their targets."""

import random

from loadwright.llm.mixing import apportion, mixed, mixed_texts, targets


def seat_by_seat(shares, seats):
    held = [0] * len(shares)
    for _ in range(seats):
        best = max(range(len(shares)), key=lambda i: (shares[i] / (2 * held[i] + 1), -i))
        held[best] += 1
    return held


def test_apportion_gives_each_seat_to_the_highest_quotient():
    rng = random.Random(1)
    for _ in range(200):
        shares = [rng.choice([0, 1, 5, rng.random() * 1000]) for _ in range(rng.randint(1, 8))]
        seats = rng.randint(0, 300)
        expected = seat_by_seat(shares, seats) if sum(shares) else [0] * len(shares)
        assert apportion(shares, seats) == expected


def test_targets_stop_at_three_times_the_size():
    assert targets([10, 1000, 1000], [1, 2, 3]) == [30.0, 792.0, 1188.0]
    assert targets([], []) == [] and targets([0, 0], [1, 2]) == [0.0, 0.0]


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 400), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(900, None, "b"), (901, "w " * 50_000, "a"), (902, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(docs, block_words=32, shard_words=20_000).collect()
    assert len(got) == len(rows)
    sources = {r.source for r in got}
    for source in sources:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        shards = max(1, -(-own[0].source_size // 20_000))
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64 * shards
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixed(docs.repartition(3), block_words=32, shard_words=20_000).collect()))


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x")], "doc_id long, text string, source string, taken string")
    assert mixed(docs.limit(0)).count() == 0
    assert mixed_texts(docs).columns == ["doc_id", "text", "source", "taken", "whole", "spans"]


def test_returned_texts_hold_the_words_of_the_mix(spark):
    rng = random.Random(3)
    text = lambda i: "".join(f"{i}.{k}" + rng.choice([" ", "\n", " \t"]) for k in range(rng.randint(1, 900)))
    rows = [(i, text(i), rng.choice(["a", "a", "a", "a", "b", "c", "c"]), 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    got, words = mixed_texts(docs).collect(), {"a": 0, "b": 0, "c": 0}
    for r in got:
        own = rows[r.doc_id][1].split()
        assert r.text.split() == own * r.whole + [w for s in r.spans for w in own[s.start : s.end]]
        assert r.n_chars in (0, len(r.text))
        words[r.source] += len(r.text.split())
    goals = {r.source: r.target for r in mixed(docs).select("source", "target").distinct().collect()}
    assert all(abs(words[s] - goals[s]) <= 128 for s in goals)
    assert {r.whole for r in got} >= {0, 1}


def test_rows_without_id_and_repeated_ids(spark):
    rows = [(None, "a " * 300, "s"), (None, "b " * 400, "s"), (5, "c " * 500, "s"), (5, "d " * 600, "s")]
    got = mixed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in got) == [(0, "a"), (0, "b"), (5, "c"), (5, "d")]
    assert abs(sum(len(r.text.split()) for r in got) - 1800) <= 128
