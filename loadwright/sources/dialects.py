"""Parse landing lines into records in the three load dialects.

Every function returns one row per record of each read spec:
``file_id, dialect, delimiter, enc, first_line_no, last_line_no, n_lines,
fields, n_fields, valid, raw_text, is_header``.

* ``quoted``: the quote state of each line is found with a distributed
  prefix scan (``with_quote_states``); single-line records need no shuffle and
  only the lines of multi-line records are grouped by their first line.
* ``raw`` and ``escaped``: one record per line after line 0, no ordering needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions import csv, text
from loadwright.functions.ordered import with_quoted_record_starts
from loadwright.sources.landing import SPEC_KEYS, per_task_broadcast, read_specs, spec_lines, task_files
from loadwright.sources.tables import LoaderTables

RECORD_COLUMNS = [
    *SPEC_KEYS, "first_line_no", "last_line_no", "n_lines", "fields", "n_fields",
    "valid", "raw_text", "is_header", "unclosed",
]


def spec_headers(t: LoaderTables, specs: DataFrame) -> DataFrame:
    """Header field count per spec (quote-aware, as for the header names).

    Taken from the task metadata, where line 0 was already decoded per task:
    tasks reading the same file with the same delimiter and encoding share it.
    """
    heads = task_files(t, active_only=False).where(F.col("columns_count").isNotNull()).select(
        "file_id", "delimiter", "enc", F.col("columns_count").alias("header_count")
    ).distinct()
    return specs.select(*SPEC_KEYS).distinct().join(heads, ["file_id", "delimiter", "enc"], "inner")


def quoted_records(t: LoaderTables, specs: DataFrame) -> DataFrame:
    lines = spec_lines(t, specs.where(F.col("dialect") == csv.QUOTED))
    out0, out1 = csv.quote_transition("text", "delimiter")
    lines = lines.withColumn("out0", out0).withColumn("out1", out1).withColumn(
        "_blank", text.is_blank(F.col("text"))
    )
    # The scan sorts and keeps lines several times over, so they travel without their patterns,
    # and in parts of a bounded number of lines however well they compress.
    lines = lines.drop("valid_utf8", *csv.PATTERN_COLUMNS).withColumn("dialect", F.lit(csv.QUOTED))
    # Spark leaves constants out of the scan's keys, so the parts must not be dealt by them either.
    lines = lines.repartition(t.line_parts(), "file_id", "delimiter", "enc", "chunk")
    # Quote state, record start and header line of every line, in one two-level scan.
    lines = with_quoted_record_starts(lines, SPEC_KEYS, "_blank")
    # A blank line outside quotes is no record; inside quotes it is part of a value.
    lines = lines.where(F.col("state_in") | ~F.col("_blank")).drop("out0", "out1", "_blank")
    single = lines.where(~F.col("state_in") & ~F.col("state_out")).select(
        *SPEC_KEYS,
        "first_line_no",
        "_hdr",
        F.col("line_no").alias("last_line_no"),
        F.lit(1).alias("n_lines"),
        F.col("text").alias("raw_text"),
        "valid",
        F.lit(False).alias("unclosed"),
    )
    # Only lines of records that span lines are grouped (shuffled) by record.
    grouped = (
        lines.where(F.col("state_in") | F.col("state_out"))
        .groupBy(*SPEC_KEYS, "first_line_no", "_hdr")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text", "valid", "state_out"))).alias("_ls"))
    )
    multi = grouped.select(
        *SPEC_KEYS,
        "first_line_no",
        "_hdr",
        F.element_at("_ls", -1)["line_no"].alias("last_line_no"),
        F.size("_ls").alias("n_lines"),
        F.array_join(F.transform("_ls", lambda x: x["text"]), "\n").alias("raw_text"),
        F.forall("_ls", lambda x: x["valid"]).alias("valid"),
        F.element_at("_ls", -1)["state_out"].alias("unclosed"),
    )
    patterns = csv.with_patterns(specs.select("delimiter").distinct()).select("delimiter", csv.P_TOKEN)
    recs = single.unionByName(multi).join(per_task_broadcast(t, patterns), "delimiter")
    recs = recs.withColumn("_body", F.expr(text.drop_final_cr_sql("raw_text")))
    fields = csv.quoted_fields("_body", "delimiter")
    return recs.select(
        *SPEC_KEYS,
        "first_line_no",
        "last_line_no",
        "n_lines",
        fields.alias("fields"),
        F.size(fields).alias("n_fields"),
        "valid",
        "raw_text",
        (F.col("first_line_no") == F.col("_hdr")).alias("is_header"),
        "unclosed",
    )


def _line_records(t: LoaderTables, specs: DataFrame, dialect: str, dealt: bool = False) -> DataFrame:
    lines = spec_lines(t, specs.where(F.col("dialect") == dialect)).where(
        (F.col("line_no") != 0) & ~text.is_blank(F.col("text"))
    )
    if dealt:
        lines = lines.repartition(t.line_parts(), "file_id", "chunk")
    if dialect == csv.RAW:
        heads = per_task_broadcast(t, spec_headers(t, specs.where(F.col("dialect") == dialect)))
        lines = lines.join(heads, SPEC_KEYS, "left")
        lines = lines.withColumn("_t", F.expr(text.drop_final_cr_sql("text"))).withColumn(
            "header_count", F.coalesce("header_count", F.lit(0))
        )
        fields, n = csv.raw_fields("_t", "header_count")
    else:
        fields, n = csv.escaped_fields("text", "delimiter")
    return lines.select(
        *SPEC_KEYS,
        F.col("line_no").alias("first_line_no"),
        F.col("line_no").alias("last_line_no"),
        F.lit(1).alias("n_lines"),
        fields.alias("fields"),
        n.alias("n_fields"),
        "valid",
        F.col("text").alias("raw_text"),
        F.lit(False).alias("is_header"),
        F.lit(False).alias("unclosed"),
    )


def spec_records(
    t: LoaderTables, specs: DataFrame, dialects: tuple[str, ...] | None = None, dealt: bool = False
) -> DataFrame:
    """Records of every spec, header excluded unless ``is_header`` is kept by the caller.

    Quoted lines are always dealt in parts of a bounded number of lines.  With ``dealt`` the others
    are too, for callers that sort or collect the records of a task; else they stay where they
    were read, in parts as large as the table's files.
    """
    dialects = dialects or (csv.QUOTED, csv.RAW, csv.ESCAPED)
    parts = []
    for d in dialects:
        if d == csv.QUOTED:
            parts.append(quoted_records(t, specs))
        else:
            parts.append(_line_records(t, specs, d, dealt))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def task_records(t: LoaderTables, tasks: DataFrame, dialect: str | None = None, dealt: bool = False) -> DataFrame:
    """Data records per task: ``task_id`` plus the record columns, headers dropped.

    ``tasks`` carries the listing columns of its file (``task_files``);
    ``dialect`` forces one dialect for all tasks instead of each target's own;
    ``dealt`` is as for ``spec_records``.
    """
    forced = F.lit(dialect) if dialect else None
    specs = per_task_broadcast(t, read_specs(t, tasks, forced))
    recs = spec_records(t, specs, (dialect,) if dialect else None, dealt).where(~F.col("is_header"))
    return recs.join(specs, SPEC_KEYS, "inner")
