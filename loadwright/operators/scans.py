"""Dialect scans of task files, record counts and multi-line record statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions import csv, paths, text
from loadwright.sources.dialects import spec_records, task_records
from loadwright.sources.landing import (
    ACCEPTED_EXTENSIONS,
    SPEC_KEYS,
    read_specs,
    readable_file,
    spec_lines,
    task_files,
)
from loadwright.sources.tables import LoaderTables


def _scan(t: LoaderTables, dialect: str) -> DataFrame:
    recs = task_records(t, task_files(t), dialect)
    return recs.select("task_id", "first_line_no", "fields", F.col("n_fields").cast("int").alias("n_fields"))


def scan_csv_quoted(t: LoaderTables) -> DataFrame:
    """Records of every active task's file read as quoted delimited text."""
    return _scan(t, csv.QUOTED)


def scan_csv_raw(t: LoaderTables) -> DataFrame:
    """Records read in the raw dialect: one per line, split on the delimiter only."""
    return _scan(t, csv.RAW)


def scan_csv_escaped(t: LoaderTables) -> DataFrame:
    """Records read in the backslash-escaped dialect (\\N is NULL)."""
    return _scan(t, csv.ESCAPED)


def scan_csv_lossy(t: LoaderTables) -> DataFrame:
    """Every line of .csv/.txt task files as text, with its UTF-8 validity.

    Declared cp1252 or latin1 decode by that table; anything else reads as UTF-8
    with invalid sequences replaced by U+FFFD (an 'auto' task never decodes as
    a single-byte set here: lossy reading is the UTF-8 fallback).
    """
    tasks = task_files(t).where(paths.extension(F.col("path")).isin(*ACCEPTED_EXTENSIONS))
    kind = text.encoding_kind(F.col("encoding"))
    tasks = tasks.withColumn("enc", F.when(kind.isin(text.LATIN1, text.CP1252), kind).otherwise(F.lit(text.UTF8)))
    specs = read_specs(t, tasks, F.lit("lossy"))
    lines = spec_lines(t, specs)
    out = lines.join(specs, SPEC_KEYS, "inner")
    return out.select("task_id", "line_no", "text", F.col("valid_utf8"))


def quoted_task_records(t: LoaderTables) -> DataFrame:
    """Records of every task's readable file in the quoted dialect."""
    return t.memo("quoted_task_records", lambda: task_records(t, task_files(t, active_only=False), csv.QUOTED))


def file_row_counts(t: LoaderTables) -> DataFrame:
    """Data records per task, active or not, header excluded; 0 when nothing readable."""

    def build() -> DataFrame:
        tasks = task_files(t, active_only=False)
        counts = quoted_task_records(t).groupBy("task_id").agg(F.count(F.lit(1)).alias("rows_count"))
        return tasks.select("task_id").join(counts, "task_id", "left").select(
            "task_id", F.coalesce("rows_count", F.lit(0)).cast("long").alias("rows_count")
        )

    return t.memo("file_row_counts", build)


def multiline_records(t: LoaderTables) -> DataFrame:
    """Per task with a readable file: records, those spanning lines, and an open final quote."""
    tasks = task_files(t).where(readable_file())
    specs = read_specs(t, tasks, F.lit(csv.QUOTED))
    recs = spec_records(t, specs, (csv.QUOTED,))
    per = recs.groupBy(*SPEC_KEYS).agg(
        F.count_if(~F.col("is_header")).alias("records"),
        F.count_if(~F.col("is_header") & (F.col("n_lines") > 1)).alias("multiline_records"),
        F.max(F.when(~F.col("is_header"), F.col("n_lines"))).alias("max_lines_per_record"),
        F.max_by("unclosed", "first_line_no").alias("unclosed_quote"),
    )
    out = specs.join(per, SPEC_KEYS, "left")
    return out.select(
        "task_id",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("multiline_records", F.lit(0)).cast("long").alias("multiline_records"),
        F.coalesce("max_lines_per_record", F.lit(1)).cast("int").alias("max_lines_per_record"),
        F.coalesce("unclosed_quote", F.lit(False)).alias("unclosed_quote"),
    )
