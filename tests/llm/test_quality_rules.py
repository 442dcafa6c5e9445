"""Counts against plain Python, and outliers among made-up texts."""

import random
import re

from loadwright.llm.quality_rules import quality_rules, text_counts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_outliers(spark):
    rng = random.Random(4)
    sentence = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(n)).capitalize()
    texts = ["\n".join(sentence(rng.randint(5, 30)) + "." for _ in range(rng.randint(2, 9))) for _ in range(300)]
    odd = [None, "", " \n\t ", "one\ntwo\none\n\n", "a b c d e a b c d e f a b c d e", "x\x0by é𝒳 \x0c#1 | <b>", "é b c"]
    odd += [sentence(60).replace(" ", "### "), sentence(60).upper(), "a b " * 9]
    rows = [(i, t, None if i % 3 else "en", None, "clash") for i, t in enumerate([*texts, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert sum(not got[i].kept for i in range(300)) == 0
    assert not got[307].kept and not got[308].kept and not got[300].kept


def test_small_groups_are_judged_by_their_language(spark):
    rng = random.Random(5)
    sentence = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(n)).capitalize()
    rows = [(i, sentence(60), "en", "big") for i in range(200)]
    rows += [(200, sentence(60).replace(" ", "### "), "en", "tiny"), (201, sentence(60), "en", "tiny")]
    rows += [(202, sentence(60).upper(), "de", None), (203, sentence(60), "de", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules(docs).collect() if not r.kept} == {200, 202}


def test_long_white_space(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b\n" + "\t" * 1_000_000 + "c")], "doc_id long, text string")
    got = text_counts(docs.selectExpr("*", "'en' AS lang", "'' AS source")).collect()
    assert [(r.n_words, r.word_chars) for r in got] == [(3, 3)]


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
