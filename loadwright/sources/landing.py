"""The landing folder: file facts, path checks, headers, encodings and read specs.

Files are given as a listing (``landing_files``) and their raw lines
(``landing_lines``).  A task reads a file with a *read spec*: the file, the
dialect, the delimiter and the encoding.  Records are parsed once per distinct
spec, so a file listed by two tasks with the same options is parsed once.

Everything a check needs to know about a task (resolved options, its file in
the listing, path status, decoding, header and target table) is gathered once
per job in ``task_meta`` and checkpointed: it is one small row per task, and
cutting its lineage keeps every later plan shallow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import csv, paths, text
from loadwright.functions.ordered import with_byte_offsets
from loadwright.operators.manifest import ESCAPED_ENGINES, all_tasks
from loadwright.session import new_run_folder
from loadwright.sources.tables import LoaderTables

ACCEPTED_EXTENSIONS = (".csv", ".txt")
SAMPLE_BYTES = 256_000
SPEC_KEYS = ["file_id", "dialect", "delimiter", "enc"]


def file_facts(t: LoaderTables) -> DataFrame:
    """Per landing file: listing columns plus line count, last line number and byte size."""

    def build() -> DataFrame:
        per = t.lines.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.octet_length("raw")).alias("line_bytes"),
            F.max("line_no").alias("last_line_no"),
        )
        f = t.landing_files.join(per, "file_id", "left")
        n = F.coalesce(F.col("n_lines"), F.lit(0))
        size = F.when(F.col("is_dir"), F.lit(None).cast("long")).when(n == 0, F.lit(0)).otherwise(
            F.col("line_bytes") + n - 1 + F.when(F.col("final_newline"), 1).otherwise(0)
        )
        return f.select(
            "file_id", "path", "is_dir", "readable", "modified_at", "final_newline",
            n.alias("n_lines"), "last_line_no", size.cast("long").alias("size_bytes"),
        )

    return t.memo("file_facts", build)


def path_status() -> Column:
    """First match: missing, not a file, wrong extension, unreadable, ok."""
    name = paths.base_name(F.col("path"))
    return (
        F.when(F.col("path").isNull() | F.col("file_id").isNull(), F.lit("missing"))
        .when(F.col("is_dir"), F.lit("not_a_file"))
        .when(
            ~F.coalesce(paths.extension(F.col("path")).isin(*ACCEPTED_EXTENSIONS), F.lit(False)),
            F.lit("bad_extension"),
        )
        .when(~F.col("readable") | name.startswith("_"), F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )


def readable_file() -> Column:
    """Scope of the scans: an existing, readable, non-directory landing file."""
    return F.col("file_id").isNotNull() & ~F.col("is_dir") & F.col("readable")


def header_lines(t: LoaderTables) -> DataFrame:
    """Line 0 of every file, read with a pushed-down filter instead of the full scan."""

    def build() -> DataFrame:
        # Copies of a line are identical rows: a hash-based distinct drops them.
        return t.table("landing_lines").where(F.col("line_no") == 0).select("file_id", "raw").distinct()

    return t.memo("header_lines", build)


def detect_encoding(t: LoaderTables, only_files: DataFrame | None = None) -> DataFrame:
    """Guess the character set of each .csv/.txt landing file from its first 256,000 bytes.

    The sample is read as UTF-8 when it is valid UTF-8 (a character cut at the
    sample's end is allowed), or when lines holding valid multi-byte characters
    outnumber invalid lines (UTF-8 with a few bad bytes); otherwise it is taken
    as windows-1252, the single-byte set the landing files use.  A file
    without lines gives 'utf8'.  ``only_files`` (a frame of file_id) limits the
    work to the files that need a guess.
    """

    def build() -> DataFrame:
        files = t.landing_files.where(
            ~F.col("is_dir") & paths.extension(F.col("path")).isin(*ACCEPTED_EXTENSIONS)
        ).select("file_id", "path")
        if only_files is not None:
            files = files.join(only_files.select("file_id").distinct(), "file_id", "left_semi")
        lines = (t.lines_of(files) if only_files is not None else t.lines).join(
            files.select("file_id"), "file_id", "left_semi"
        ).withColumn("_n", F.octet_length("raw"))
        sample = with_byte_offsets(lines, ["file_id"], "_n", limit=SAMPLE_BYTES, parts=t.line_parts())
        room = F.lit(SAMPLE_BYTES) - F.col("start_offset")
        cut = F.col("_n") > room
        part = F.substring("raw", F.lit(1), F.least(F.col("_n"), room).cast("int"))
        valid_whole = text.is_valid_utf8(part)
        valid_cut = F.exists(
            F.array(*[F.lit(k) for k in (1, 2, 3)]),
            lambda k: text.is_valid_utf8(F.substring(part, F.lit(1), F.length(part) - k)),
        )
        sample = sample.withColumn("_valid", valid_whole | (cut & valid_cut)).withColumn(
            "_high", text.has_high_byte(part)
        )
        per = sample.groupBy("file_id").agg(
            F.sum(F.least(F.col("_n"), room)).alias("sample_bytes"),
            F.count_if(~F.col("_valid")).alias("invalid_lines"),
            F.count_if(F.col("_valid") & F.col("_high")).alias("multibyte_lines"),
        )
        out = files.join(per, "file_id", "left")
        guess = F.when(
            F.coalesce(F.col("invalid_lines"), F.lit(0)) == 0, F.lit(text.UTF8)
        ).when(F.col("multibyte_lines") > F.col("invalid_lines"), F.lit(text.UTF8)).otherwise(
            F.lit(text.CP1252)
        )
        return out.select(
            "file_id",
            "path",
            guess.alias("encoding"),
            F.coalesce("sample_bytes", F.lit(0)).cast("long").alias("sample_bytes"),
            F.coalesce("invalid_lines", F.lit(0)).cast("long").alias("invalid_lines"),
        )

    if only_files is not None:
        return build()
    return t.memo("detect_encoding", build)


def _checkpoint(t: LoaderTables, df: DataFrame, name: str) -> DataFrame:
    """Write a small frame to the shared work folder and read it back (lineage cut).

    A written Parquet table is computed once (an RDD checkpoint computes its
    input twice), survives lost executors, and carries size statistics the
    planner can use.
    """
    path = new_run_folder(t.spark, name)
    df.write.parquet(path)
    return t.spark.read.parquet(path)


def task_meta(t: LoaderTables) -> DataFrame:
    """One row per task (active or not) with everything the checks need.

    Columns: the resolved task; its landing file (``file_id``, ``is_dir``,
    ``readable``, ``modified_at``, ``final_newline``); ``status`` of the path
    check; ``enc``, the encoding kind it decodes with ('auto' resolved by
    detection); the header (``header_line``, ``columns_name``,
    ``columns_count``, ``has_duplicates``, ``has_blank``; NULL without a
    readable first line); and the target table (``schema_exists``,
    ``table_exists``, ``old_columns``, ``old_rows``).
    """

    def build() -> DataFrame:
        tasks = all_tasks(t)
        files = t.landing_files.select(
            F.col("path").alias("_fpath"), "file_id", "is_dir", "readable", "modified_at", "final_newline"
        )
        j = tasks.join(files, tasks["path"] == files["_fpath"], "left").drop("_fpath")
        j = j.withColumn("status", path_status()).withColumn("enc", text.encoding_kind(F.col("encoding")))
        auto = j.where(F.col("active") & (F.col("enc") == "auto") & F.col("file_id").isNotNull())
        det = detect_encoding(t, auto).select("file_id", F.col("encoding").alias("_det"))
        j = j.join(det, "file_id", "left").withColumn(
            "enc",
            F.when(F.col("enc") == "auto", F.coalesce("_det", F.lit(text.UTF8))).otherwise(F.col("enc")),
        ).drop("_det")
        # Header: line 0 decoded as the task decodes, BOM and final CR removed.
        heads = header_lines(t).withColumnRenamed("raw", "_h")
        j = csv.with_patterns(j.join(heads, "file_id", "left"))
        readable_head = readable_file() & F.col("_h").isNotNull()
        line = F.expr(text.drop_final_cr_sql(text.decode_sql(text.strip_bom_sql("_h", "0"), "enc")))
        j = j.withColumn("header_line", F.when(readable_head, line))
        j = j.withColumn(
            "columns_name",
            F.when(F.col("header_line").isNotNull(), F.expr(csv.header_names_sql("header_line", "delimiter"))),
        ).drop("_h", *csv.PATTERN_COLUMNS)
        j = j.withColumns(
            {
                "columns_count": F.size("columns_name"),
                "has_duplicates": F.size(F.array_distinct("columns_name")) < F.size("columns_name"),
                "has_blank": F.exists("columns_name", lambda x: x == ""),
            }
        ).withColumn("columns_count", F.when(F.col("columns_name").isNotNull(), F.col("columns_count")))
        # Target: does the schema exist, and the table (names compared exactly)?
        tables = t.target_tables
        schemas = (
            tables.select("target_name", F.col("schema_name").alias("schema"))
            .unionByName(
                t.load_targets.where(F.col("default_schema").isNotNull()).select(
                    "target_name", F.col("default_schema").alias("schema")
                )
            )
            .distinct()
            .withColumn("_schema_known", F.lit(True))
        )
        known = tables.select(
            "target_name",
            F.col("schema_name").alias("schema"),
            F.col("table_name").alias("table_destination"),
            F.col("column_names").alias("old_columns"),
            F.col("row_count").alias("old_rows"),
        )
        j = j.join(schemas, ["target_name", "schema"], "left").join(
            known, ["target_name", "schema", "table_destination"], "left"
        )
        skip = (F.col("schema") == "") | F.lower(F.col("db_engine")).isin(*ESCAPED_ENGINES)
        j = j.withColumns(
            {
                "schema_exists": skip | F.coalesce("_schema_known", F.lit(False)),
                "table_exists": F.col("old_columns").isNotNull(),
            }
        ).drop("_schema_known")
        return _checkpoint(t, j, "task-meta")

    return t.memo("task_meta", build)


def small_task_frames(t: LoaderTables) -> bool:
    """Whether frames with at most one row per task (specs, headers) may be broadcast.

    Decided once per job from the checkpointed task table, whose row count
    bounds every such frame.
    """
    from loadwright.functions.joins import BROADCAST_MAX_ROWS

    return t.memo("small_tasks", lambda: task_meta(t).limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS)


def per_task_broadcast(t: LoaderTables, df: DataFrame) -> DataFrame:
    """Broadcast a frame of at most one row per task when the task list is small."""
    return F.broadcast(df) if small_task_frames(t) else df


def task_files(t: LoaderTables, active_only: bool = True, with_lines: bool = False) -> DataFrame:
    """Tasks with their landing file (file_id NULL when missing) and check inputs.

    ``with_lines`` adds line counts and sizes, which need a pass over the lines.
    """
    meta = task_meta(t)
    if active_only:
        meta = meta.where(F.col("active"))
    if with_lines:
        facts = file_facts(t).select("file_id", "n_lines", "last_line_no", "size_bytes")
        meta = meta.join(facts, "file_id", "left")
    return meta


def checked_tasks(t: LoaderTables) -> DataFrame:
    """Active tasks with their file facts and path status."""
    return task_files(t)


def file_headers(t: LoaderTables) -> DataFrame:
    """Per active task with a readable file that has lines: header names and flags."""
    return checked_tasks(t).where(F.col("columns_name").isNotNull()).select(
        "task_id", "file_id", "delimiter", "enc", "header_line", "columns_name", "columns_count",
        "has_duplicates", "has_blank",
    )


def read_specs(t: LoaderTables, tasks: DataFrame, dialect: Column | None = None) -> DataFrame:
    """Map tasks to read specs: task_id, file_id, dialect, delimiter, enc.

    ``tasks`` comes from ``task_files``.  Only readable, non-directory files are
    read.  ``dialect`` overrides the task's own.
    """
    scoped = tasks.where(readable_file())
    if dialect is not None:
        scoped = scoped.withColumn("dialect", dialect)
    return scoped.where(F.col("dialect").isNotNull()).select("task_id", *SPEC_KEYS)


def spec_lines(t: LoaderTables, specs: DataFrame) -> DataFrame:
    """Decoded lines of every distinct spec: spec keys, patterns, line_no, chunk, text, validity."""
    distinct_specs = per_task_broadcast(t, csv.with_patterns(specs.select(*SPEC_KEYS).distinct()))
    j = t.lines.join(distinct_specs, "file_id", "inner")
    raw = text.strip_bom_sql("raw", "line_no")
    return j.select(
        *SPEC_KEYS,
        *csv.PATTERN_COLUMNS,
        "line_no",
        "chunk",
        F.expr(text.decode_sql(raw, "enc")).alias("text"),
        F.expr(text.valid_in_sql(raw, "enc")).alias("valid"),
        text.is_valid_utf8(F.col("raw")).alias("valid_utf8"),
    )
