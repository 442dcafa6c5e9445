"""The n-gram Jaccard join against a brute-force comparison of all pairs."""

import random

from loadwright.llm.similar_documents import least_matches, one_of_each_group, similar_documents

SCHEMA = "doc_id long, text string, lang string, grp string, n long"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def rows_with_near_copies():
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(80)]
        for copy in range(rng.choice([1, 2, 8])):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(80)] = "changed"
            rows.append(" ".join(changed))
    rows += [None, "", "  ", "one two", "One  two", "x" * 200_000]
    return [(i, text, None, "clash", 1) for i, text in enumerate(rows)]


def test_matches_brute_force(spark):
    rows = rows_with_near_copies()
    sets = [shingles(r[1]) for r in rows]
    links = {i: set() for i in range(len(rows))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
    group = {}
    for i in links:
        reach, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        group[i] = min(reach)
    got = {r.doc_id: r for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert {i: r.group_id for i, r in got.items()} == group
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "grp", "n"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_empty_table_and_missing_ids(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "en", "", 0), (None, "a b c d e f", "en", "", 0), (3, "a b c d e f", "en", "", 0)] * 2
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in got) == [(0, 0)] * 4 + [(3, 1)] * 2


def test_rows_that_repeat_an_id_with_other_texts(spark):
    plain, other = ("".join(f"{c}{i} " for i in range(40)) for c in "ab")
    rows = [(7, plain, "en", "", 0), (7, other, "en", "", 0), (8, plain + "end", "en", "", 0), (9, other + "end", "en", "", 0)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == [(7, 1), (7, 1), (8, 1), (9, 1)]


def test_pruning_bound_grows_with_the_values_compared():
    assert least_matches(16, 0.8, 1e-5) < least_matches(64, 0.8, 1e-5) < 52
