"""Repeated paragraphs against a brute-force comparison."""

import random

from loadwright.llm.repeated_passages import bands_for, repeated_passages, repeated_strings, without_repeated_passages, without_words


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_removes_all_but_the_first(spark):
    rng = random.Random(8)
    pool = [[f"w{rng.randrange(900)}" for _ in range(60)] for _ in range(15)]
    rows = []
    for i in range(60):
        lines = [f"short line {i % 3}"]
        for words in rng.sample(pool, 2) if i % 2 else [[f"u{rng.randrange(9000)}" for _ in range(40)]]:
            words = list(words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(60) % len(words)] = "changed"
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines), "clash", None))
    rows += [(60, None, "", 1), (61, "", "", 1), (62, "\n\n", "", 1), (63, rows[1][1].split("\n")[1], "", 1), (None, rows[1][1], "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, n_chars int")
    places = [(i, n, x) for i, t, *_ in rows if i is not None for n, x in enumerate((t or "").split("\n")) if len(x.split()) >= 30]
    sets = [shingles(x) for *_, x in places]
    label = list(range(len(places)))
    for _ in label:
        for i, a in enumerate(sets):
            label[i] = min(label[j] for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b))
    expected = {places[i][:2]: places[k][:2] for i, k in enumerate(label) if i != k}
    got = {(r.doc_id, r.line): (r.first_doc, r.first_line) for r in repeated_passages(docs).collect()}
    assert got == expected and len(got) > 10
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert 63 not in left and left[60] is None and left[0] == rows[0][1]
    assert all(left[i].startswith("short line") for i in range(60))
    assert repeated_passages(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    assert (1 - 0.8**3) ** bands_for(0.8, 3, 1e-5) <= 1e-5


def test_passages_inside_long_lines_and_over_short_ones(spark):
    rng = random.Random(9)
    new = lambda n: [f"u{rng.randrange(10**9)}" for _ in range(n)]
    passage, wrapped = new(150), new(50)
    over = lambda words, n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    rows = [
        (1, " ".join(new(300) + passage + new(400))),
        (2, " ".join(new(20) + passage + new(500))),
        (3, f"Heading\n{over(passage, 8)}\n{' '.join(new(40))}"),
        (4, " ".join(new(9) + wrapped + new(200))),
        (5, " ".join(new(70)) + "\n" + over(wrapped, 25) + "\n" + " ".join(new(70))),
        (6, "ha " * 500),
        (7, " ".join(new(60) + passage[:29] + new(60))),
    ]
    docs = spark.createDataFrame([*rows, (None, rows[0][1]), (8, None), (9, "")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    seen = set()
    for i, text in rows:
        words = left[i].split()
        runs = {tuple(words[k : k + 50]) for k in range(len(words) - 49)}
        assert i == 6 or not runs & seen
        seen |= runs
        assert set(text.split()) - set(passage) - set(wrapped) <= set(words)
    assert left[1] == rows[0][1] and left[4] == rows[3][1] and left[7] == rows[6][1] and left[9] == ""
    assert left[3].startswith("Heading\n") and left[3].count("\n") < 8 and len(left[6].split()) >= 30
    assert {r.doc_id for r in repeated_strings(docs).collect()} == {2, 3, 5, 6}


def test_short_lines_beside_a_cut_stay():
    long = " ".join(map(str, range(40)))
    assert without_words(f"Title\n\n{long}\n{long}", [(0, 0, 31)]) == "Title\n\n" + " ".join(map(str, range(30, 40))) + f"\n{long}"
    assert without_words(f"{long}\nbetween\n{long}", [(0, 0, 50)]) == " ".join(map(str, range(9, 40)))
