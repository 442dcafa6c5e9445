"""Line statistics, prefix estimates and column profiles against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadwright.operators import files, profile
from loadwright.sources import landing
from loadwright.sources.tables import LoaderTables

from . import brute_force as bf


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return LoaderTables(spark, f"{data_dir}/sf0.01", chunk_lines=64)


def _lines(t):
    out = {}
    for r in t.lines.select("file_id", "line_no", "raw").collect():
        out.setdefault(r.file_id, []).append((r.line_no, bytes(r.raw)))
    return {k: sorted(v) for k, v in out.items()}


def _valid(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_file_line_stats(t):
    lines = _lines(t)
    final = {r.file_id: r.final_newline for r in t.landing_files.collect()}
    got = {r.file_id: tuple(r)[1:] for r in files.file_line_stats(t).collect()}
    for fid, ls in lines.items():
        raws = [b for _, b in ls]
        crlf = sum(b.endswith(b"\r") for b in raws)
        followed = raws if final[fid] else raws[:-1]
        ending = "lf" if crlf == 0 else ("crlf" if all(b.endswith(b"\r") for b in followed) else "mixed")
        want = (
            len(raws), sum(b in (b"", b"\r") for b in raws), crlf, ending, max(len(b) for b in raws),
            raws[0].startswith(b"\xef\xbb\xbf") if ls[0][0] == 0 else False, sum(not _valid(b) for b in raws),
        )
        assert got[fid] == want, fid


def test_approx_row_estimate(t):
    lines = _lines(t)
    final = {r.file_id: r.final_newline for r in t.landing_files.collect()}
    got = {r.file_id: tuple(r)[1:] for r in files.approx_row_estimate(t).collect()}
    for fid, ls in lines.items():
        if len(ls) < 2:
            assert fid not in got
            continue
        raws = [b for _, b in ls]
        size = sum(len(b) for b in raws) + len(raws) - 1 + (1 if final[fid] else 0)
        n, nbytes, offset = 0, 0, len(raws[0]) + 1
        for i, b in enumerate(raws[1:], start=1):
            last = i == len(raws) - 1
            has_lf = not (last and not final[fid])
            inside = size <= 256_000 or offset + len(b) + 1 <= 256_000
            if inside:
                n += 1
                nbytes += len(b) + (1 if has_lf else 0)
            offset += len(b) + 1
        est = None if nbytes == 0 else int((size - len(raws[0]) - 1) * n / nbytes + 0.5)
        assert got[fid] == (size, n, nbytes, est), fid


def _task_records(t):
    tasks = landing.task_files(t).where((F.col("status") == "ok") & F.col("dialect").isNotNull())
    lines = _lines(t)
    out = {}
    for task in tasks.collect():
        decoded = bf.file_lines(lines.get(task.file_id, []), task.enc)
        h = task.columns_count or 0
        if task.dialect == "quoted":
            recs = [v for _, v in bf.quoted_records(decoded, task.delimiter)[1:]]
        elif task.dialect == "raw":
            recs = [v for _, v, _ in bf.raw_records(decoded, task.delimiter, h)]
        else:
            recs = [v for _, v, _ in bf.escaped_records(decoded, task.delimiter)]
        out[task.task_id] = (h, recs)
    return out


def test_column_profile_and_duplicates(t):
    recs = _task_records(t)
    got = {(r.task_id, r.position): tuple(r)[3:] for r in profile.column_profile(t).collect()}
    widths = {(r.task_id, r.position): tuple(r)[2:] for r in profile.value_width_report(t).collect()}
    for task_id, (h, rows) in recs.items():
        for pos in range(1, h + 1):
            vals = [(r[pos - 1] if r is not None and pos <= len(r) else None) for r in rows]
            present = [v for v in vals if v is not None]
            lens = [len(v) for v in present]
            want = (
                len(vals), sum(v is None for v in vals), sum(v == "" for v in vals), len(set(present)),
                min(lens) if lens else None, max(lens) if lens else None,
            )
            if rows:
                assert got[(task_id, pos)] == want, (task_id, pos)
            trimmed = [v.rstrip(" ") for v in present]
            if trimmed:
                assert widths[(task_id, pos)] == (
                    sum(len(v) > 255 for v in trimmed), max(len(v) for v in trimmed),
                    max(len(v.encode("utf-8")) for v in trimmed),
                )
    dups = {r.task_id: tuple(r)[1:] for r in profile.duplicate_records(t).collect()}
    for task_id, (_h, rows) in recs.items():
        c = Counter(tuple(r) if r is not None else None for r in rows)
        assert dups[task_id] == (len(rows), len(c), len(rows) - len(c), max(c.values()) if c else 0)
