"""File-level operators: stats, path checks, headers, line statistics and sniffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions import csv, paths, text
from loadwright.functions.ordered import with_byte_offsets
from loadwright.sources import landing
from loadwright.sources.landing import SAMPLE_BYTES, checked_tasks, file_facts, task_files
from loadwright.operators.manifest import _EXT, RESOLVED_TASKS_SQL
from loadwright.sources.tables import LoaderTables

MB = 1_048_576
# Delimiters the sniffer considers, in tie-breaking order.
SNIFF_DELIMITERS = [";", ",", "|", "\t"]


def file_stats(t: LoaderTables) -> DataFrame:
    """Per task, active or not: existence, base name, extension, size and modification time."""
    f = task_files(t, active_only=False, with_lines=True)
    exists = F.col("file_id").isNotNull()
    size = F.when(exists & ~F.col("is_dir"), F.col("size_bytes"))
    return f.select(
        "task_id",
        "path",
        exists.alias("exists"),
        (exists & ~F.col("is_dir")).alias("is_file"),
        paths.base_name(F.col("path")).alias("file_name"),
        paths.extension(F.col("path")).alias("extension"),
        size.cast("long").alias("size_bytes"),
        F.bround(size / F.lit(MB), 2).cast("double").alias("size_mb"),
        F.when(exists, F.col("modified_at")).alias("last_modified"),
    )


def check_paths(t: LoaderTables) -> DataFrame:
    """Per active task: missing, not_a_file, bad_extension, unreadable or ok (first match)."""
    return checked_tasks(t).select(
        "task_id", "path", F.when(F.col("status") != "missing", F.col("file_id")).alias("file_id"), "status"
    )


def file_headers(t: LoaderTables) -> DataFrame:
    """Per task with a readable file that has lines: header names in order and flags."""
    return landing.file_headers(t).select(
        "task_id", "columns_name", F.col("columns_count").cast("int"), "has_duplicates", "has_blank"
    )


def header_name_check(t: LoaderTables) -> DataFrame:
    """Header names a table cannot take as they are: blank, repeated, repeated ignoring case, long."""
    h = landing.file_headers(t).select("task_id", F.posexplode("columns_name").alias("pos0", "column_name"))
    h = h.withColumn("position", (F.col("pos0") + 1).cast("int"))
    w_exact = Window.partitionBy("task_id", "column_name").orderBy("position")
    w_lower = Window.partitionBy("task_id", F.lower("column_name")).orderBy("position")
    h = h.withColumn("_n_exact", F.row_number().over(w_exact)).withColumn(
        "_n_lower", F.row_number().over(w_lower)
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("column_name") == "", F.lit("blank")),
            F.when(F.col("_n_exact") > 1, F.lit("duplicate")),
            F.when((F.col("_n_exact") == 1) & (F.col("_n_lower") > 1), F.lit("duplicate_nocase")),
            F.when(F.length("column_name") > 63, F.lit("over_63")),
        )
    )
    return h.select("task_id", "position", "column_name", F.explode(problems).alias("problem"))


def file_line_stats(t: LoaderTables) -> DataFrame:
    """Per landing file with lines: blank lines, line endings, longest line, BOM, bad UTF-8."""
    lines = t.lines
    per = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.octet_length("raw") == 0) | (F.hex("raw") == "0D")).alias("blank_lines"),
        F.count_if(F.hex(F.substring("raw", -1, 1)) == "0D").alias("crlf_lines"),
        F.max(F.octet_length("raw")).cast("int").alias("max_line_bytes"),
        F.max(F.when(F.col("line_no") == 0, text.has_bom(F.col("raw")))).alias("_bom"),
        F.count_if(~text.is_valid_utf8(F.col("raw"))).alias("invalid_utf8_lines"),
        F.max_by(F.hex(F.substring("raw", -1, 1)) == "0D", "line_no").alias("_last_cr"),
        F.max("line_no").alias("_last"),
    )
    facts = t.landing_files.select("file_id", "final_newline")
    per = per.join(facts, "file_id", "left")
    # Lines followed by a line feed: all but the last, plus the last when the file ends in one.
    followed = F.col("lines") - F.when(F.coalesce("final_newline", F.lit(False)), 0).otherwise(1)
    crlf_followed = F.col("crlf_lines") - F.when(
        F.coalesce("final_newline", F.lit(False)) | ~F.col("_last_cr"), 0
    ).otherwise(1)
    ending = (
        F.when(F.col("crlf_lines") == 0, F.lit("lf"))
        .when(crlf_followed == followed, F.lit("crlf"))
        .otherwise(F.lit("mixed"))
    )
    return per.select(
        "file_id",
        F.col("lines").cast("long"),
        F.col("blank_lines").cast("long"),
        F.col("crlf_lines").cast("long"),
        ending.alias("line_ending"),
        "max_line_bytes",
        F.coalesce("_bom", F.lit(False)).alias("has_bom"),
        F.col("invalid_utf8_lines").cast("long"),
    )


def encoding_mismatch(t: LoaderTables) -> DataFrame:
    """Tasks whose declared encoding contradicts the bytes of their file."""
    tasks = checked_tasks(t).where(landing.readable_file())
    declared = F.lower(F.replace(F.col("encoding"), F.lit("-"), F.lit("")))
    tasks = tasks.select("task_id", "file_id", declared.alias("declared"))
    per_file = (
        t.lines.join(tasks.select("file_id").distinct(), "file_id", "left_semi")
        .groupBy("file_id")
        .agg(
            F.count_if(~text.is_valid_utf8(F.col("raw"))).alias("bad_lines"),
            F.max(text.has_high_byte(F.col("raw"))).alias("_high"),
        )
    )
    j = tasks.join(per_file, "file_id", "inner")
    problem = F.when((F.col("declared") == "utf8") & (F.col("bad_lines") > 0), F.lit("utf8_invalid")).when(
        F.col("declared").isin("latin1", "cp1252") & (F.col("bad_lines") == 0) & F.col("_high"),
        F.lit("single_byte_but_utf8"),
    )
    return j.select("task_id", "declared", problem.alias("problem"), F.col("bad_lines").cast("long")).where(
        F.col("problem").isNotNull()
    )


def delimiter_sniff(t: LoaderTables) -> DataFrame:
    """Guess each file's delimiter from its header line and compare with the declared one."""
    tasks = checked_tasks(t).where(landing.readable_file())
    j = tasks.join(landing.header_lines(t), "file_id", "inner")
    line = F.decode(F.col("raw"), "ISO-8859-1")
    outside = F.regexp_replace(line, '"[^"]*+(?:"|$)', "")
    counts = F.array(
        *[
            F.struct(
                (F.length(outside) - F.length(F.replace(outside, F.lit(d), F.lit("")))).alias("n"),
                F.lit(-i).alias("rank"),
                F.lit(d).alias("d"),
            )
            for i, d in enumerate(SNIFF_DELIMITERS)
        ]
    )
    best = F.array_max(counts)
    sniffed = F.when(best["n"] > 0, best["d"])
    return j.select(
        "task_id",
        F.col("delimiter").alias("declared"),
        sniffed.alias("sniffed"),
        F.when(sniffed.isNotNull(), F.col("delimiter") == sniffed).alias("agrees"),
    )


def detect_encoding(t: LoaderTables) -> DataFrame:
    """Character set guess per .csv/.txt landing file (see ``landing.detect_encoding``)."""
    return landing.detect_encoding(t)


def approx_row_estimate(t: LoaderTables) -> DataFrame:
    """Estimate each file's line count from its first 256,000 bytes and its size."""
    facts = file_facts(t).where(F.col("n_lines") >= 2)
    lines = t.lines.join(facts.select("file_id"), "file_id", "left_semi").withColumn(
        "_n", F.octet_length("raw")
    )
    # Lines whose line feed lies inside the sample: end offset (with LF) <= limit.
    pre = with_byte_offsets(lines, ["file_id"], "_n", limit=SAMPLE_BYTES, parts=t.line_parts())
    pre = pre.join(facts.select("file_id", "size_bytes", "final_newline", "last_line_no"), "file_id")
    small = F.col("size_bytes") <= SAMPLE_BYTES
    # The file's last line has no line feed unless the file ends with one.
    last = F.col("line_no") == F.col("last_line_no")
    lf = F.when(last & ~F.coalesce("final_newline", F.lit(False)), 0).otherwise(1)
    inside = F.when(small, F.lit(True)).otherwise(F.col("start_offset") + F.col("_n") + 1 <= SAMPLE_BYTES)
    pre = pre.withColumn("_in", inside & (F.col("line_no") != 0)).withColumn("_lf", lf)
    per = pre.groupBy("file_id", "size_bytes").agg(
        F.count_if("_in").alias("prefix_lines"),
        F.sum(F.when(F.col("_in"), F.col("_n") + F.col("_lf")).otherwise(0)).alias("prefix_bytes"),
        F.max(F.when(F.col("line_no") == 0, F.col("_n") + 1)).alias("_head"),
    )
    est = F.when(
        F.col("prefix_bytes") > 0,
        F.round(
            (F.col("size_bytes") - F.col("_head")).cast("decimal(38,6)")
            * F.col("prefix_lines")
            / F.col("prefix_bytes"),
            0,
        ),
    )
    return per.select(
        "file_id",
        F.col("size_bytes").cast("long"),
        F.col("prefix_lines").cast("long"),
        F.col("prefix_bytes").cast("long"),
        est.cast("long").alias("estimate"),
    )


# DuckDB statements of the path check and file stats, for tests.
CHECK_PATHS_SQL = f"""
WITH r AS (SELECT * FROM ({RESOLVED_TASKS_SQL}) WHERE active)
SELECT r.task_id, r.path, f.file_id,
  CASE WHEN r.path IS NULL OR f.file_id IS NULL THEN 'missing'
       WHEN f.is_dir THEN 'not_a_file'
       WHEN coalesce({_EXT.format(p="r.path")} NOT IN ('.csv', '.txt'), true) THEN 'bad_extension'
       WHEN NOT f.readable OR starts_with(regexp_extract(r.path, '[^/]*$'), '_') THEN 'unreadable'
       ELSE 'ok' END AS status
FROM r LEFT JOIN landing_files f ON f.path = r.path
"""

FILE_STATS_SQL = f"""
WITH r AS ({RESOLVED_TASKS_SQL}),
l AS (SELECT file_id, count(*) AS n, sum(octet_length(raw)) AS b
      FROM (SELECT DISTINCT file_id, line_no, raw FROM landing_lines) GROUP BY file_id),
s AS (
  SELECT r.task_id, r.path, f.file_id, f.is_dir, f.modified_at,
         CASE WHEN f.file_id IS NOT NULL AND NOT f.is_dir
              THEN coalesce(l.b + l.n - 1 + CASE WHEN f.final_newline THEN 1 ELSE 0 END, 0) END AS size_bytes
  FROM r LEFT JOIN landing_files f ON f.path = r.path LEFT JOIN l ON l.file_id = f.file_id
)
SELECT task_id, path, file_id IS NOT NULL AS exists, (file_id IS NOT NULL AND NOT is_dir) AS is_file,
       regexp_extract(path, '[^/]*$') AS file_name, {_EXT.format(p="path")} AS extension,
       size_bytes, round_even(size_bytes / 1048576, 2) AS size_mb,
       CASE WHEN file_id IS NOT NULL THEN modified_at END AS last_modified
FROM s
"""
