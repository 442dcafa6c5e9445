"""Dialect readers over the sample tables, checked file by file against the plain readers."""

import pytest
from pyspark.sql import functions as F

from loadwright.operators import scans
from loadwright.sources import landing
from loadwright.sources.tables import LoaderTables

from . import brute_force as bf


def _inputs(t):
    tasks = landing.task_files(t).where(landing.readable_file()).select("task_id", "file_id", "delimiter", "enc").collect()
    lines = {}
    for r in t.lines.select("file_id", "line_no", "raw").collect():
        lines.setdefault(r.file_id, []).append((r.line_no, bytes(r.raw)))
    return tasks, lines


def _check(reader, parser, t):
    tasks, lines = _inputs(t)
    got = {}
    for r in reader(t).collect():
        got.setdefault(r.task_id, []).append((r.first_line_no, r.fields, r.n_fields))
    for task in tasks:
        decoded = bf.file_lines(lines.get(task.file_id, []), task.enc)
        want = sorted(parser(decoded, task.delimiter))
        assert sorted(got.get(task.task_id, [])) == want, task.task_id


def _quoted(decoded, d):
    return [(no, vals, len(vals)) for no, vals in bf.quoted_records(decoded, d)[1:]]


def _raw(decoded, d):
    if not decoded:
        return []
    return bf.raw_records(decoded, d, len(bf.header_names(decoded[0][1], d)))


def _escaped(decoded, d):
    return bf.escaped_records(decoded, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quoted_matches_plain_reader(spark, data_dir, scale):
    _check(scans.scan_csv_quoted, _quoted, LoaderTables(spark, f"{data_dir}/{scale}", chunk_lines=64))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_and_escaped_match_plain_readers(spark, data_dir, scale):
    t = LoaderTables(spark, f"{data_dir}/{scale}", chunk_lines=64)
    _check(scans.scan_csv_raw, _raw, t)
    _check(scans.scan_csv_escaped, _escaped, t)


def test_headers_match_plain_reader(spark, data_dir):
    t = LoaderTables(spark, f"{data_dir}/sf0.01")
    tasks, lines = _inputs(t)
    got = {r.task_id: list(r.columns_name) for r in landing.file_headers(t).collect()}
    for task in tasks:
        decoded = bf.file_lines(lines.get(task.file_id, []), task.enc)
        if decoded and decoded[0][0] == 0:
            assert got[task.task_id] == bf.header_names(decoded[0][1], task.delimiter)
