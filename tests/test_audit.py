"""Audit trail: parsing junk lines, run history, table replays and ordered questions."""

import json

import pytest

from loadwright.operators import history
from loadwright.sources import audit

from .builders import make_tables


def _line(ts, evento, **det):
    return json.dumps({"timestamp": ts, "evento": evento, "detalles": det}, ensure_ascii=False)


A, B = "aaaa-1", "bbbb-2"
LOG1 = "/logs/h1/log_20240101_000000.json"
LOG2 = "/logs/h1/log_20240102_000000.json"
LINES = [
    (LOG1, 1, _line("2024-01-01T00:00:00.000001", "process_start", execution_id=A)),
    (LOG1, 2, _line("2024-01-01T00:00:01", "table_truncated", execution_id=A, table="t1", schema="s")),
    (LOG1, 3, _line("2024-01-01T00:00:02.5", "file_success", execution_id=A, file="/x/f1.csv", destination_table="t1", schema="s", rows_inserted=10, duration_seconds=1.0)),
    (LOG1, 4, _line("2024-01-01T00:00:03.5", "file_error", execution_id=A, file="/x/f2.csv", destination_table="t2", schema="s", error="zero_rows", duration_seconds=0.2)),
    (LOG1, 5, ""),
    (LOG1, 6, '{"timestamp": "2024-01-01T00:00:04", "evento": "file_st'),
    (LOG1, 7, "[1]"),
    (LOG1, 8, "null"),
    (LOG1, 9, '{"evento": 5}'),
    (LOG1, 10, _line("2024-01-01T00:00:05", "table_created", tabla="t3", schema="s")),
    (LOG1, 11, _line("2024-01-01T00:00:06", "process_complete", execution_id=A, status="PARTIAL", total_tasks=2, successful_tasks=1, failed_tasks=1, total_rows=10)),
    # A second run in the next log: no truncate, the same file appended again.
    (LOG2, 1, _line("2024-01-02T00:00:00", "process_start", execution_id=B)),
    (LOG2, 2, _line("2024-01-02T00:00:01", "file_start", execution_id=B, file="/x/f1.csv", destination_table="t1", schema="s")),
    (LOG2, 3, _line("2024-01-02T00:00:02", "file_success", execution_id=B, file="/x/f1.csv", destination_table="t1", schema="s", rows_inserted=30, duration_seconds=2.0)),
    (LOG2, 4, _line("2024-01-02T00:00:02", "file_success", execution_id=B, file="/x/f1.csv", destination_table="t1", schema="s", rows_inserted=30, duration_seconds=2.0)),
    (LOG2, 5, _line("2024-01-02T00:00:03", "file_start", execution_id=B, file="/x/ñ.csv", destination_table="t2", schema="s")),
    (LOG2, 4, _line("2024-01-02T00:00:02", "file_success", execution_id=B, file="/x/f1.csv", destination_table="t1", schema="s", rows_inserted=30, duration_seconds=2.0)),
]


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(spark, audit_lines=LINES)


def test_scan_skips_non_events(tables):
    got = {(r.log_path, r.line_no): r.evento for r in audit.scan_audit_log(tables).collect()}
    assert (LOG1, 5) not in got and (LOG1, 6) not in got and (LOG1, 7) not in got
    assert (LOG1, 8) not in got and (LOG1, 9) not in got
    assert got[(LOG1, 10)] == "table_created"
    assert len(got) == 11


def test_file_history_counts_identical_lines_once(tables):
    rows = history.file_history(tables).collect()
    assert sorted((r.log_path, r.line_no, r.status) for r in rows) == [
        (LOG1, 3, "success"), (LOG1, 4, "error"), (LOG2, 3, "success"),
    ]


def test_process_history_and_unfinished(tables):
    ph = {r.execution_id: (r.status, r.total_rows, r.log_path) for r in history.process_history(tables).collect()}
    assert ph == {A: ("PARTIAL", 10, LOG1), B: (None, None, LOG2)}
    un = {r.execution_id: r.last_evento for r in history.unfinished_runs(tables).collect()}
    assert un == {B: "file_start"}
    resume = [(r.execution_id, r.file) for r in history.resume_stopped_run(tables).collect()]
    assert resume == [(B, "/x/ñ.csv")]


def test_replays(tables):
    tl = {(r.log_path, r.line_no): r.running_rows for r in history.table_load_history(tables).collect()}
    assert tl == {(LOG1, 3): 10, (LOG2, 3): 40}
    dup = [(r.execution_id, r.earlier_execution_id, r.duplicated_rows) for r in history.rerun_duplicate_loads(tables).collect()]
    assert dup == [(B, A, 10)]
    change = [(r.previous_rows, r.rows_inserted, r.flagged) for r in history.row_count_change(tables).collect()]
    assert change == [(10, 30, True)]


def test_latest_log_and_summaries(tables):
    latest = [(r.folder, r.log_path, r.lines) for r in history.latest_log(tables).collect()]
    assert latest == [("/logs/h1", LOG2, 5)]
    chk = {r.execution_id: (r.successful, r.failed, r.rows, r.matches) for r in history.check_logged_summaries(tables).collect()}
    assert chk == {A: (1, 1, 10, True)}
    late = {(r.log_path, r.line_no): list(r.reasons) for r in history.late_audit_lines(tables).collect()}
    assert late == {}
