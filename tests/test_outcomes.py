"""A mixed manifest: every outcome code, table replay, and what the load writes."""

import pytest

from loadwright.operators import outcomes
from loadwright.plans import load

from .builders import file_rows, make_tables

FILES = {
    "/land/orders.csv": b"id;total\n1;10\n2;20\n3;30\n",
    "/land/orders2.csv": b"id;total\n4;40\n",
    "/land/customer.csv": b"c;n\n7;ana\n8;bo\n",
    "/land/part.csv": b"p;name\n1;bolt\n2;nut\n",
    "/land/region.csv": b"r\nnorth\n",
    "/land/supplier.csv": b"a;b;c\n1;2;3\n",
    "/land/header_only.csv": b"h1;h2\n",
    "/land/nation.csv": b"n\nx\n",
    "/land/ragged.csv": b"a;b\n1;2\n3\n",
    "/land/dup_header.csv": b"a;a\n1;2\n",
    "/land/notes.dat": b"a;b\n1;2\n",
}


@pytest.fixture(scope="module")
def tables(spark):
    listing, lines = file_rows(FILES)
    t = [
        # task_id, manifest, order, name, file, delimiter, encoding, table, schema, create, truncate, active
        (10, 1, 0, "orders", "orders.csv", None, None, "orders", None, None, None, True),
        (11, 1, 1, "customer", "customer.csv", None, None, "customer", None, True, False, True),
        (12, 1, 2, "part", "part.csv", None, None, "part", None, True, True, True),
        (13, 1, 3, "region", "region.csv", None, None, "region", None, True, False, False),
        (14, 1, 4, "missing", "missing.csv", None, None, "missing", None, True, False, True),
        (15, 1, 5, "supplier", "supplier.csv", None, None, "supplier", None, True, True, True),
        (16, 1, 6, "header only", "header_only.csv", None, None, "ho", None, True, False, True),
        (17, 1, 7, "orders again", "./orders2.csv", None, None, "orders", None, None, False, True),
        (18, 1, 8, "ragged", "ragged.csv", None, None, "rg", None, True, False, True),
        (19, 1, 9, "dup", "dup_header.csv", None, None, "dup", None, True, False, True),
        (20, 1, 10, "no table", "orders.csv", None, None, None, None, True, False, True),
        (21, 1, 11, "no create", "orders.csv", None, None, "nc", None, False, False, True),
        (22, 1, 12, "extension", "notes.dat", None, None, "customer", None, True, False, True),
        (30, 2, 0, "nation", "nation.csv", None, None, "nation", "nope", True, False, True),
        (40, 3, 0, "oracle", "orders.csv", None, None, "o", None, True, False, True),
    ]
    return make_tables(
        spark,
        chunk_lines=2,
        load_targets=[
            ("pg", "postgres", "public", None, None, "INFO"),
            ("pg2", "postgres", None, None, None, "INFO"),
            ("ora", "oracle", "FIN", None, None, "INFO"),
        ],
        manifests=[
            (1, "main", "pg", "/land/", None, ";", True, False, True),
            (2, "second", "pg2", "/land", "public", ";", True, False, True),
            (3, "other", "ora", "/land", None, ";", True, False, True),
        ],
        load_tasks=t,
        landing_files=listing,
        landing_lines=lines,
        target_tables=[
            (1, "pg", "public", "customer", ["c", "n"], ["varchar(255)", "varchar(255)"], 10),
            (2, "pg", "public", "part", ["p", "name"], ["varchar(255)", "text"], 5),
            (3, "pg", "public", "supplier", ["a", "b"], ["varchar(255)", "varchar(255)"], 4),
        ],
    )


def test_outcomes(tables):
    got = {r.task_id: (r.status, r.error, r.rows_inserted) for r in outcomes.task_outcomes_view(tables).collect()}
    assert got == {
        10: ("success", None, 3),
        11: ("success", None, 2),
        12: ("success", None, 2),
        14: ("table_creation_error", "header_unreadable", 0),
        15: ("file_error", "column_count", 0),
        16: ("file_error", "zero_rows", 0),
        17: ("success", None, 1),
        18: ("file_error", "rejected_rows", 0),
        19: ("table_creation_error", "bad_header", 0),
        20: ("table_creation_error", "no_table", 0),
        21: ("table_creation_error", "create_disabled", 0),
        22: ("file_error", "bad_extension", 0),
        30: ("table_creation_error", "schema_missing", 0),
    }


def test_run_summary(tables):
    got = {r.manifest_id: tuple(r)[1:] for r in outcomes.run_summary(tables).collect()}
    assert got == {1: (12, 4, 8, 8, "PARTIAL"), 2: (1, 0, 1, 0, "PARTIAL"), 3: (0, 0, 0, 0, "FAILED")}


def test_table_replay(tables):
    appends = {r.task_id: (r.rows_before, r.rows_inserted, r.rows_after) for r in outcomes.load_append(tables).collect()}
    assert appends == {10: (0, 3, 3), 11: (10, 2, 12), 17: (3, 1, 4)}
    replaces = {r.task_id: (r.rows_before, r.replaced, r.rows_after) for r in outcomes.load_replace(tables).collect()}
    assert replaces == {12: (5, True, 2), 15: (4, False, 4)}
    created = {r.table_name: (list(r.column_names), r.creating_task_id) for r in outcomes.load_new_table(tables).collect()}
    # A table is created even when the creating task's load then fails.
    assert created == {"orders": (["id", "total"], 10), "ho": (["h1", "h2"], 16), "rg": (["a", "b"], 18)}
    final = {r.table_name: (r.final_rows, r.last_task_id) for r in outcomes.table_final_state(tables).collect()}
    assert final == {
        "customer": (12, 11), "part": (2, 12), "supplier": (4, None), "orders": (4, 17), "ho": (0, None),
        "rg": (0, None),
    }


def test_check_rows(tables):
    got = [(r.task_id, r.first_line_no, r.problem, r.n_fields) for r in outcomes.check_rows(tables).collect()]
    assert got == [(18, 2, "field_count", 1)]
