"""File profiles and column profiles.

The file profile is one record per active task: existence, validity, an error
code, sizes, encoding, header names and the record count.  Column profiles look
at the values a load would write: column i of a record is field i, up to the
header's count (missing fields count as NULL, surplus fields are ignored).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import paths
from loadwright.operators.files import MB
from loadwright.operators.outcomes import dealt_task_records, ok_task_records
from loadwright.operators.scans import file_row_counts
from loadwright.sources import landing
from loadwright.sources.landing import ACCEPTED_EXTENSIONS, task_files
from loadwright.sources.tables import LoaderTables

PROFILE_COLUMNS = [
    "task_id", "file_name", "file_path", "exists", "valid_csv", "error", "analysis_error",
    "file_size_mb", "file_size_bytes", "encoding", "delimiter", "columns_name",
    "columns_count", "rows_count", "last_modified", "extension",
]

# Values a type check ignores: they stand for "no value" in the landing files.
NULL_MARKERS = ["NULL", "null", "N/A"]


def file_profile(t: LoaderTables) -> DataFrame:
    """One profile record per active task, failed files included."""

    def build() -> DataFrame:
        f = task_files(t, with_lines=True)
        rows = file_row_counts(t)
        enc = landing.detect_encoding(t).select("file_id", F.col("encoding").alias("_guess"))
        j = f.join(rows, "task_id", "left").join(enc, "file_id", "left")
        exists = F.col("file_id").isNotNull()
        name = paths.base_name(F.col("path"))
        ext = paths.extension(F.col("path"))
        error = (
            F.when(~exists, F.lit("file_not_found"))
            .when(F.col("is_dir") | ~F.col("readable") | name.startswith("_"), F.lit("io_error"))
            .when(F.col("size_bytes") == 0, F.lit("empty_file"))
            .when(~F.coalesce(ext.isin(*ACCEPTED_EXTENSIONS), F.lit(False)), F.lit("unsupported_extension"))
            .when(F.coalesce(F.col("header_line"), F.lit("")) == "", F.lit("parse_error"))
        )
        detail = (
            F.when(error == "file_not_found", F.concat(F.lit("No such file: "), F.coalesce("path", F.lit(""))))
            .when(error == "io_error", F.when(F.col("is_dir"), F.lit("Is a directory")).otherwise(F.lit("Permission denied")))
            .when(error == "empty_file", F.lit("File is empty"))
            .when(error == "unsupported_extension", F.concat(F.lit("Unsupported extension: "), F.coalesce(ext, F.lit("(none)"))))
            .when(error == "parse_error", F.lit("Header line is blank"))
        )
        valid = error.isNull()
        size = F.when(exists & ~F.col("is_dir"), F.col("size_bytes"))
        no_guess = F.coalesce(error.isin("file_not_found", "io_error", "empty_file", "unsupported_extension"), F.lit(False))
        return j.select(
            "task_id",
            name.alias("file_name"),
            F.col("path").alias("file_path"),
            exists.alias("exists"),
            valid.alias("valid_csv"),
            error.alias("error"),
            detail.alias("analysis_error"),
            F.bround(size / F.lit(MB), 2).cast("double").alias("file_size_mb"),
            size.cast("long").alias("file_size_bytes"),
            F.when(~no_guess, F.coalesce("_guess", F.lit("utf8"))).alias("encoding"),
            "delimiter",
            F.when(valid, F.col("columns_name")).otherwise(F.array().cast("array<string>")).alias("columns_name"),
            F.when(valid, F.col("columns_count")).otherwise(0).cast("long").alias("columns_count"),
            F.when(valid, F.col("rows_count")).otherwise(0).cast("long").alias("rows_count"),
            F.when(exists, F.col("modified_at")).alias("last_modified"),
            ext.alias("extension"),
            "manifest_id",
        )

    return t.memo("file_profile", build)


def summarise_profile(profile: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Totals of a profile: files, rows read, files ok, files in error."""
    aggs = [
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.sum("rows_count"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(F.col("valid_csv")).alias("files_ok"),
        F.count_if(~F.col("valid_csv")).alias("files_error"),
    ]
    if by:
        return profile.groupBy(*by).agg(*aggs)
    return profile.agg(*aggs)


def profile_summary(t: LoaderTables) -> DataFrame:
    """Exactly one row totalling the whole profile."""
    return summarise_profile(file_profile(t))


def column_detail(t: LoaderTables) -> DataFrame:
    """One row per (task, header position); a task without names gives one NULL row."""
    checked = landing.checked_tasks(t).select("task_id", "path", "status")
    heads = landing.file_headers(t).select("task_id", "columns_name")
    j = checked.join(heads, "task_id", "left")
    names = F.when(F.col("status") == "ok", F.coalesce("columns_name", F.array().cast("array<string>"))).otherwise(
        F.array().cast("array<string>")
    )
    out = j.select(
        "task_id", paths.base_name(F.col("path")).alias("file_name"), F.posexplode_outer(names).alias("pos0", "column_name")
    )
    return out.select(
        "task_id", "file_name", (F.col("pos0") + 1).cast("int").alias("position"), "column_name"
    )


def values_of(records: DataFrame) -> DataFrame:
    """One row per (task, record, column position): ``task_id, first_line_no, position, value``."""
    h = F.coalesce(F.col("header_count"), F.lit(0))
    positions = F.when(h > 0, F.sequence(F.lit(1), h)).otherwise(F.array().cast("array<int>"))
    cells = F.transform(positions, lambda i: F.struct(i.alias("position"), F.get(F.col("fields"), i - 1).alias("value")))
    return records.select("task_id", "first_line_no", F.explode(cells).alias("c")).select(
        "task_id", "first_line_no", "c.position", "c.value"
    )


def column_values(t: LoaderTables) -> DataFrame:
    return t.memo("column_values", lambda: values_of(ok_task_records(t)))


def _names(t: LoaderTables) -> DataFrame:
    return landing.file_headers(t).select(
        "task_id", F.posexplode("columns_name").alias("pos0", "column_name")
    ).select("task_id", (F.col("pos0") + 1).cast("int").alias("position"), "column_name")


def column_profile(t: LoaderTables) -> DataFrame:
    """Per task and column: records, NULLs, empty strings, distinct values, length range."""
    v = values_of(dealt_task_records(t))
    per = v.groupBy("task_id", "position").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empty"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    return per.join(_names(t), ["task_id", "position"], "left").select(
        "task_id", F.col("position").cast("int"), "column_name",
        F.col("records").cast("long"), F.col("nulls").cast("long"), F.col("empty").cast("long"),
        F.col("distinct_values").cast("long"), "min_length", "max_length",
    )


def value_width_report(t: LoaderTables) -> DataFrame:
    """Per column with values: values over 255 characters, longest in characters and bytes."""
    v = column_values(t).where(F.col("value").isNotNull())
    trimmed = F.rtrim("value")
    return v.groupBy("task_id", "position").agg(
        F.count_if(F.length(trimmed) > 255).cast("long").alias("over_255"),
        F.max(F.length(trimmed)).cast("int").alias("max_chars"),
        F.max(F.octet_length(trimmed)).cast("int").alias("max_utf8_bytes"),
    ).select("task_id", F.col("position").cast("int"), "over_255", "max_chars", "max_utf8_bytes")


def approx_distinct_values(t: LoaderTables, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column."""
    v = column_values(t).where(F.col("value").isNotNull())
    return v.groupBy("task_id", "position").agg(
        F.approx_count_distinct("value", relative_sd).cast("double").alias("approx_distinct")
    ).select("task_id", F.col("position").cast("int"), "approx_distinct")


def value_length_quantiles(t: LoaderTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of value lengths (trailing spaces removed)."""
    v = column_values(t).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.length(F.rtrim("value")), [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("task_id", "position").agg(q.alias("q")).select(
        "task_id",
        F.col("position").cast("int"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def duplicate_records(t: LoaderTables) -> DataFrame:
    """Per task: records, distinct records, repeats and the largest group of equal records."""
    r = dealt_task_records(t)
    groups = r.groupBy("task_id", "fields").agg(F.count(F.lit(1)).alias("n"))
    per = groups.groupBy("task_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_records"), F.max("n").alias("max_copies")
    )
    tasks = landing.checked_tasks(t).where((F.col("status") == "ok") & F.col("dialect").isNotNull()).select("task_id")
    j = tasks.join(per, "task_id", "left")
    rec = F.coalesce("records", F.lit(0))
    dis = F.coalesce("distinct_records", F.lit(0))
    return j.select(
        "task_id",
        rec.cast("long").alias("records"),
        dis.cast("long").alias("distinct_records"),
        (rec - dis).cast("long").alias("duplicates"),
        F.coalesce("max_copies", F.lit(0)).cast("long").alias("max_copies"),
    )


def type_checks(value: Column) -> dict[str, Column]:
    """Whether a trimmed text fits each type, narrowest first."""
    date = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    real_day = F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd").isNotNull()
    return {
        "integer": value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "decimal": value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"),
        "date": value.rlike("^" + date + "$") & real_day,
        "timestamp": value.rlike("^" + date + r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?$")
        & real_day,
    }


def column_type_inference(t: LoaderTables) -> DataFrame:
    """The narrowest type every value of a column fits: integer, decimal, date, timestamp or text."""
    v = column_values(t).select("task_id", "position", F.btrim("value").alias("v"))
    v = v.where(F.col("v").isNotNull() & (F.col("v") != "") & ~F.col("v").isin(*NULL_MARKERS))
    fits = type_checks(F.col("v"))
    per = v.groupBy("task_id", "position").agg(
        F.count(F.lit(1)).alias("checked_values"),
        *[F.count_if(~c).alias(f"_miss_{k}") for k, c in fits.items()],
    )
    positions = column_values(t).select("task_id", "position").distinct()
    j = positions.join(per, ["task_id", "position"], "left")
    kind = F.when(F.coalesce("checked_values", F.lit(0)) == 0, F.lit("unknown"))
    for k in fits:
        kind = kind.when(F.col(f"_miss_{k}") == 0, F.lit(k))
    kind = kind.otherwise(F.lit("text"))
    return j.select(
        "task_id", F.col("position").cast("int"), kind.alias("type"),
        F.coalesce("checked_values", F.lit(0)).cast("long").alias("checked_values"),
    )


# Record-level data-quality rules: name -> boolean SQL expression over the
# record's ``fields`` (array<string>), ``n_fields`` and ``header_count``.  True
# means the record breaks the rule.
DEFAULT_QUALITY_RULES: dict[str, str] = {
    "ragged_record": "n_fields IS NULL OR n_fields <> header_count",
    "null_marker": "exists(fields, x -> btrim(x) IN ('NULL', 'null', 'N/A'))",
    "padded_value": "exists(fields, x -> x <> btrim(x))",
    "empty_record": "forall(fields, x -> x IS NULL OR btrim(x) = '')",
    "value_over_255": "exists(fields, x -> length(rtrim(x)) > 255)",
}


def quality_rule_counts(t: LoaderTables, rules: Mapping[str, str] | None = None) -> DataFrame:
    """Per task and rule: records checked and records that break the rule."""
    rules = dict(rules or DEFAULT_QUALITY_RULES)
    r = ok_task_records(t)
    per = r.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.coalesce(F.expr(expr), F.lit(False))).alias(f"_r{i}") for i, expr in enumerate(rules.values())],
    )
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, name in enumerate(rules)])
    return per.select("task_id", "records", F.explode(pairs).alias("p")).select(
        "task_id", "p.rule", F.col("records").cast("long"), F.col("p.violations").cast("long")
    )
