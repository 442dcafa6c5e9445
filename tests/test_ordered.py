"""Two-level ordered scans against sequential Python over random inputs."""

import random

import pytest
from pyspark.sql import functions as F

from loadwright.functions.ordered import prefix_last, prefix_reset_sum, with_byte_offsets, with_last_marked, with_quote_states


def _transition_rows(seed, files=3, lines=40):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        no = 0
        for _ in range(lines):
            no += rnd.choice([1, 1, 1, 2, 5])
            # (out if the line starts outside quotes, out if it starts inside)
            out0, out1 = rnd.choice([(False, True), (True, False), (False, False), (True, True), (False, True)])
            rows.append((f, no, out0, out1))
    return rows


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_quote_states_match_sequential(spark, chunk):
    rows = _transition_rows(chunk)
    df = spark.createDataFrame(rows, "file_id long, line_no long, out0 boolean, out1 boolean").withColumn(
        "chunk", F.floor(F.col("line_no") / chunk)
    )
    got = {(r.file_id, r.line_no): (r.state_in, r.state_out) for r in with_quote_states(df, ["file_id"]).collect()}
    want = {}
    state = {}
    for f, no, o0, o1 in sorted(rows):
        s = state.get(f, False)
        out = o1 if s else o0
        want[(f, no)] = (s, out)
        state[f] = out
    assert got == want


@pytest.mark.parametrize("chunk", [1, 4, 1000])
def test_last_marked_match_sequential(spark, chunk):
    rnd = random.Random(chunk)
    rows = [(f, n, rnd.random() < 0.3) for f in range(3) for n in range(0, 60, rnd.choice([1, 2]))]
    df = spark.createDataFrame(rows, "file_id long, line_no long, m boolean").withColumn(
        "chunk", F.floor(F.col("line_no") / chunk)
    )
    got = {(r.file_id, r.line_no): (r.last, r.first) for r in with_last_marked(df, ["file_id"], "m", "last", "first").collect()}
    want, last = {}, {}
    firsts = {}
    for f, n, m in sorted(rows):
        if m:
            last[f] = n
            firsts.setdefault(f, n)
        want[(f, n)] = last.get(f)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] == firsts.get(k[0]) for k, v in got.items())


def test_reset_sum_and_prefix_last_match_sequential(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", None]:
        for i in range(50):
            rows.append((key, i, i // 6, rnd.randint(0, 9), rnd.random() < 0.15))
    df = spark.createDataFrame(rows, "k string, o long, day long, add long, reset boolean")
    out = prefix_reset_sum(df, ["k"], ["o"], "day", F.col("add"), F.col("reset"), "running")
    out = prefix_last(out, ["k"], ["o"], "day", F.when(F.col("add") > 5, F.col("o")), "last_big")
    got = {(r.k, r.o): (r.running, r.last_big) for r in out.collect()}
    want = {}
    run, big = {}, {}
    for k, o, _day, add, reset in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        cur = 0 if reset else run.get(k, 0)
        cur += add
        run[k] = cur
        want[(k, o)] = (cur, big.get(k))
        if add > 5:
            big[k] = o
    assert got == want


@pytest.mark.parametrize("chunk", [1, 2, 5, 1000])
def test_record_starts_match_sequential(spark, chunk):
    from loadwright.functions.ordered import with_quoted_record_starts

    rnd = random.Random(100 + chunk)
    rows = [(f, no, o0, o1, rnd.random() < 0.2) for f, no, o0, o1 in _transition_rows(chunk, files=3, lines=50)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, out0 boolean, out1 boolean, blank boolean")
    df = df.withColumn("chunk", F.floor(F.col("line_no") / chunk))
    got = {
        (r.file_id, r.line_no): (r.state_in, r.state_out, r.first_line_no, r._hdr)
        for r in with_quoted_record_starts(df, ["file_id"], "blank").collect()
    }
    want, state, last, first = {}, {}, {}, {}
    for f, no, o0, o1, blank in sorted(rows):
        s = state.get(f, False)
        out = o1 if s else o0
        if not s and not blank:
            last[f] = no
            first.setdefault(f, no)
        want[(f, no)] = (s, out, last.get(f))
        state[f] = out
    assert {k: v[:3] for k, v in got.items()} == want
    assert all(v[3] == first.get(k[0]) for k, v in got.items())


def test_byte_offsets_are_found_in_bounded_parts(spark):
    rows = [(f, i, i // 10, 4) for f in (1, 2) for i in range(400)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, chunk long, n int")
    found = with_byte_offsets(lines.coalesce(1), ["file_id"], "n", limit=1500, parts=8)
    # Lines of real files are too large to be broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = found.select("file_id", "line_no", "start_offset", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r.file_id, r.line_no, r.start_offset) for r in rows) == [(f, i, 5 * i) for f in (1, 2) for i in range(300)]
    assert len({r.part for r in rows}) > 3
