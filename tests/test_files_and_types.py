"""Typed columns of files with and without records, and files that largely coincide."""

from loadwright.operators.outcomes import typed_load_casts
from loadwright.operators.similarity import overlapping_files
from tests.builders import file_rows, make_tables

LINES = [f"{i};name {i}\n" for i in range(40)]
FILES = {
    "/in/typed.csv": b"id;day\n1;2024-01-02\nx;2024-02-30\n",
    "/in/empty.csv": b"id;day\n",
    "/in/ragged.csv": b"id;day\n1\n",
    "/in/first.csv": ("id;name\n" + "".join(LINES)).encode(),
    "/in/again.csv": ("ID;NAME\n" + "".join(LINES[2:])).encode(),
    "/in/half.csv": ("id;name\n" + "".join(LINES[20:])).encode(),
}


def tables(spark):
    listing, lines = file_rows(FILES)
    names = ("typed.csv", "empty.csv", "ragged.csv", "missing.csv")
    return make_tables(
        spark,
        load_targets=[("pg", "postgres", None, None, None, "INFO")],
        manifests=[(1, "m", "pg", "/in", None, ";", True, False, True)],
        load_tasks=[(i, 1, i, None, name, ";", "utf-8", "typed", "s", True, False, True) for i, name in enumerate(names, 1)],
        landing_files=listing,
        landing_lines=lines,
        target_tables=[(1, "pg", "s", "typed", ["id", "day"], ["integer", "date"], 0)],
    )


def test_typed_columns_of_every_file_that_would_load(spark):
    got = sorted(tuple(r) for r in typed_load_casts(tables(spark)).collect())
    assert got == [(1, 1, "integer", 2, 1), (1, 2, "date", 2, 1), (2, 1, "integer", 0, 0), (2, 2, "date", 0, 0)]


def test_pairs_of_files_that_largely_coincide(spark):
    got = [tuple(r) for r in overlapping_files(tables(spark)).collect()]
    assert got == [(4, 5, 0.95)]
