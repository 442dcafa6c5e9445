"""Fill-in-the-middle outputs against a plain cut by units, and rebuilt exactly."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from loadwright.llm.fill_in_middle import fill_in_middle, restored, unit_ends

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    hexes = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hexes[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def texts():
    rng = random.Random(3)
    alphabet = "abzAZ  \n\t.,;<>é字🙂0123\\$"
    rows = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    # Made-up texts with markers of the output in them, which must stay as they are.
    return [*rows, None, "", "a", " ", "has <S> in it", "<P", "P> <M>", "<P<S>>", "word " * 300_000]


def test_outputs_and_round_trip(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts())] + [(None, "no id", "x", 0), (7, "twice", "x", 0), (7, "twice", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(3)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple((x is None, x) for x in row)
    wanted = [(i, *expected(i, t), t or "") for i, t, *_ in rows]
    assert sorted((tuple(r) for r in got), key=key) == sorted(wanted, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_long_texts_are_cut_between_units():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice("aaaaaaab. é") for _ in range(rng.randint(0, 80)))
        assert unit_ends(text, stretch=rng.randint(2, 9)).tolist() == [m.end() for m in UNIT.finditer(text)]


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
