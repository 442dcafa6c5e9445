"""Dialect readers on byte-exact edge files, checked against the plain-Python readers."""

import pytest
from pyspark.sql import functions as F

from loadwright.operators import outcomes, scans
from loadwright.sources import landing
from loadwright.sources.dialects import quoted_records

from . import brute_force as bf
from .builders import file_rows, make_tables

FILES = {
    "/in/plain.csv": b"a;b\n1;x\n2;y\n",
    "/in/quoted_delim.csv": b'a;b\n1;"x;y"\n',
    "/in/doubled_quote.csv": b'a;b\n1;"p""q"\n',
    "/in/nulls.csv": b'a;b;c\n;"";\\N\n',
    "/in/multiline.csv": b'a;b\n1;"x\ny"\n2;z\n',
    "/in/escaped.csv": b"a;b\n1;x\\;y\n2;\\\\\n3;a\\nb\n",
    "/in/crlf.csv": b"a;b\r\n1;x\r\n2;\"m\r\nn\"\r\n",
    "/in/ragged.csv": b"a;b\n1\n2;x;y\n3;z\n",
    "/in/blank_lines.csv": b"a;b\n\n1;x\n\r\n2;y\n",
    "/in/bom.csv": b"\xef\xbb\xbfa;b\n1;x\n",
    "/in/quoted_header.csv": b'a;"b;c"\n1;2\n',
    "/in/unclosed.csv": b'a;b\n1;"open\n2;still\n3;x\n',
    "/in/long_multi.csv": b'a;b\n1;"l1\nl2\nl3\nl4\nl5\nl6"\n2;"p""\n""q"\n3;r\n',
    "/in/after_quote.csv": b'a;b\n"ab"cd;e\nx"y;"z"\n',
    "/in/lone_backslash.csv": b"a;b\n1;x\\\n2;y\n",
    "/in/header_only.csv": b"a;b\n",
    "/in/empty.csv": b"",
}


def _tables(spark, chunk_lines):
    listing, lines = file_rows(FILES)
    tasks = [
        (100 + i, 1, i, f"t{i}", path, ";", "utf8", f"tbl{i}", "public", True, False, True)
        for i, path in enumerate(FILES)
    ]
    return make_tables(
        spark,
        chunk_lines=chunk_lines,
        load_targets=[("pg", "postgres", "public", None, None, "INFO")],
        manifests=[(1, "m", "pg", "/in", None, ";", True, False, True)],
        load_tasks=tasks,
        landing_files=listing,
        landing_lines=lines,
    )


def _expected(parser):
    out = {}
    listing, lines = file_rows(FILES)
    by_file = {}
    for fid, no, raw in lines:
        by_file.setdefault(fid, []).append((no, bytes(raw)))
    for i, (fid, path, *_rest) in enumerate(listing):
        decoded = bf.file_lines(by_file.get(fid, []), "utf8")
        out[100 + i] = parser(decoded)
    return out


def _quoted(decoded):
    recs = bf.quoted_records(decoded, ";")
    return [(no, vals, len(vals)) for no, vals in recs[1:]]


def _raw(decoded):
    if not decoded:
        return []
    h = len(bf.header_names(decoded[0][1], ";"))
    return bf.raw_records(decoded, ";", h)


def _escaped(decoded):
    return bf.escaped_records(decoded, ";")


def _actual(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.task_id, []).append((r.first_line_no, r.fields, r.n_fields))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("chunk_lines", [1, 2, 1 << 20])
@pytest.mark.parametrize(
    "reader,parser", [(scans.scan_csv_quoted, _quoted), (scans.scan_csv_raw, _raw), (scans.scan_csv_escaped, _escaped)]
)
def test_dialects_match_plain_readers(spark, chunk_lines, reader, parser):
    t = _tables(spark, chunk_lines)
    got = _actual(reader(t))
    want = {k: sorted(v) for k, v in _expected(parser).items() if v}
    assert got == want


def test_quoted_values_follow_the_dialect_rules(spark):
    got = _actual(scans.scan_csv_quoted(_tables(spark, 2)))
    assert got[101] == [(1, ["1", "x;y"], 2)]
    assert got[102] == [(1, ["1", 'p"q'], 2)]
    assert got[103] == [(1, [None, "", "\\N"], 3)]
    assert got[104] == [(1, ["1", "x\ny"], 2), (3, ["2", "z"], 2)]
    assert got[106] == [(1, ["1", "x"], 2), (2, ["2", "m\r\nn"], 2)]
    # An unclosed quote runs to the end of the file.
    assert got[111] == [(1, ["1", "open\n2;still\n3;x"], 2)]


def test_escaped_and_raw_rules(spark):
    t = _tables(spark, 2)
    esc = _actual(scans.scan_csv_escaped(t))
    assert esc[103] == [(1, ["", '""', None], 3)]
    assert esc[105] == [(1, ["1", "x;y"], 2), (2, ["2", "\\"], 2), (3, ["3", "a\nb"], 2)]
    assert esc[114] == [(1, None, None), (2, ["2", "y"], 2)]
    raw = _actual(scans.scan_csv_raw(t))
    assert raw[107] == [(1, ["1"], 1), (2, ["2", "x;y"], 3), (3, ["3", "z"], 2)]
    # Quotes are data; the surplus piece joins the last field.
    assert raw[101] == [(1, ["1", '"x;y"'], 3)]


def test_headers_and_row_counts(spark):
    t = _tables(spark, 2)
    heads = {r.task_id: list(r.columns_name) for r in landing.file_headers(t).collect()}
    assert heads[110] == ["a", "b;c"]
    assert heads[109] == ["a", "b"]
    counts = {r.task_id: r.rows_count for r in scans.file_row_counts(t).collect()}
    assert counts[115] == 0 and counts[116] == 0
    assert counts[104] == 2 and counts[108] == 2


def test_multiline_statistics(spark):
    t = _tables(spark, 2)
    stats = {r.task_id: r for r in scans.multiline_records(t).collect()}
    assert stats[112].multiline_records == 2 and stats[112].max_lines_per_record == 6
    assert stats[111].unclosed_quote is True
    assert stats[100].max_lines_per_record == 1


def test_quoted_lines_that_compress_well_stay_spread_over_tasks(spark):
    listing, lines = file_rows({"/in/same.csv": b"a;b\n" + b'1;"x"\n' * 2000})
    t = make_tables(
        spark,
        chunk_lines=100,
        load_targets=[("pg", "postgres", "public", None, None, "INFO")],
        manifests=[(1, "m", "pg", "/in", None, ";", True, False, True)],
        load_tasks=[(100, 1, 0, "t", "/in/same.csv", ";", "utf8", "tbl", "public", True, False, True)],
        landing_files=listing,
        landing_lines=lines,
    )
    records = quoted_records(t, landing.read_specs(t, landing.checked_tasks(t)))
    parts = [r.part for r in records.select(F.spark_partition_id().alias("part")).collect()]
    assert len(parts) == 2001
    assert len(set(parts)) > 1


@pytest.mark.parametrize("engine", ["postgres", "sqlserver", "mysql"])
def test_records_to_sort_are_dealt_in_bounded_parts(spark, engine):
    listing, lines = file_rows({"/in/long.csv": b"a;b\n" + b"1;x\n" * 400})
    t = make_tables(
        spark,
        chunk_lines=10,
        load_targets=[("db", engine, "public", None, None, "INFO")],
        manifests=[(1, "m", "db", "/in", None, ";", True, False, True)],
        load_tasks=[(1, 1, 0, "t", "/in/long.csv", ";", "utf8", "tbl", "public", True, False, True)],
        landing_files=listing,
        landing_lines=lines,
    )
    t = t.with_frames(landing_lines=t.table("landing_lines").coalesce(1))
    parts = outcomes.dealt_task_records(t).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 400
    assert max(r["count"] for r in parts) < 300
