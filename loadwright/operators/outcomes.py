"""Validation and the outcome of every task, and what the loads do to each table.

All checks run before anything is written: path, schema, table creation, column
count, bad records and empty files.  The first failing check names the error.
Table state is then replayed in (manifest_id, task_order) order: an append adds
its records, a replace sets the count, a failed task changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.manifest import dialect_of
from loadwright.sources import landing
from loadwright.sources.dialects import task_records
from loadwright.sources.landing import checked_tasks
from loadwright.sources.tables import LoaderTables

MAX_VALUE_CHARS = 255
TABLE_KEY = ["target_name", "schema", "table_destination"]
CREATION_ERRORS = ("no_table", "schema_missing", "create_disabled", "header_unreadable", "bad_header")


def value_lengths(fields: Column) -> Column:
    """Character length of each value with trailing spaces removed (NULL for NULL)."""
    return F.transform(fields, lambda x: F.length(F.rtrim(x)))


def record_problem(dialect: Column, n_fields: Column, header_count: Column, fields: Column) -> Column:
    """Why a record would make a load fail, or NULL."""
    wrong_count = F.when(
        dialect == "raw", n_fields < header_count
    ).otherwise(n_fields != header_count)
    too_long = F.exists(fields, lambda x: F.length(F.rtrim(x)) > MAX_VALUE_CHARS)
    return (
        F.when(F.coalesce(wrong_count, F.lit(False)), F.lit("field_count"))
        .when(n_fields.isNull(), F.lit("bad_escape"))
        .when(too_long, F.lit("too_long"))
    )


def records_of(t: LoaderTables, tasks: DataFrame, dealt: bool = False) -> DataFrame:
    """Records of ``tasks`` (rows of ``checked_tasks``) in each target's dialect, with header count."""
    heads = landing.file_headers(t).select("task_id", F.col("columns_count").alias("header_count"))
    return task_records(t, tasks, dealt=dealt).join(heads, "task_id", "left")


def ok_task_records(t: LoaderTables) -> DataFrame:
    """Records of all tasks whose path check passed."""
    return t.memo("ok_task_records", lambda: records_of(t, checked_tasks(t).where(F.col("status") == "ok")))


def dealt_task_records(t: LoaderTables) -> DataFrame:
    """The same records in parts of a bounded number of lines, for jobs that sort them or keep distinct ones."""
    return t.memo("dealt_task_records", lambda: records_of(t, checked_tasks(t).where(F.col("status") == "ok"), dealt=True))


def check_rows(t: LoaderTables) -> DataFrame:
    """Records that would make a load fail: wrong field count, bad escape, or too long."""
    r = ok_task_records(t)
    problem = record_problem(F.col("dialect"), F.col("n_fields"), F.col("header_count"), F.col("fields"))
    return r.select(
        "task_id",
        "first_line_no",
        problem.alias("problem"),
        F.col("n_fields").cast("int"),
        F.array_max(value_lengths(F.col("fields"))).cast("int").alias("max_length"),
    ).where(F.col("problem").isNotNull())


def record_stats(t: LoaderTables) -> DataFrame:
    """Per ok task: data records and records that would fail (one pass over the records)."""

    def build() -> DataFrame:
        r = ok_task_records(t)
        problem = record_problem(F.col("dialect"), F.col("n_fields"), F.col("header_count"), F.col("fields"))
        return r.groupBy("task_id").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(problem.isNotNull()).alias("rejected")
        )

    return t.memo("record_stats", build)


def _order_key() -> Column:
    return F.struct("manifest_id", "task_order", "task_id")


def task_checks(t: LoaderTables) -> DataFrame:
    """Every active task of a known engine with all check inputs and its table's creator."""

    def build() -> DataFrame:
        j = checked_tasks(t).where(F.col("dialect").isNotNull()).join(record_stats(t), "task_id", "left")
        has_table_name = F.col("table_destination").isNotNull() & (F.col("table_destination") != "")
        header_ok = (F.col("status") == "ok") & F.col("columns_name").isNotNull()
        can_create = (
            has_table_name
            & F.col("schema_exists")
            & ~F.col("table_exists")
            & F.col("create_table")
            & header_ok
            & ~F.col("has_blank")
            & ~F.col("has_duplicates")
        )
        j = j.withColumn("_can_create", can_create).withColumnsRenamed(
            {"old_columns": "_old_columns", "old_rows": "_old_rows"}
        )
        creators = (
            j.where("_can_create")
            .groupBy(*TABLE_KEY)
            .agg(F.min(F.struct(_order_key().alias("k"), F.col("columns_name").alias("cols"))).alias("_creator"))
        )
        return j.join(creators, TABLE_KEY, "left")

    return t.memo("task_checks", build)


def task_outcomes(t: LoaderTables) -> DataFrame:
    """One row per active task of a known engine: status, first error, rows inserted."""

    def build() -> DataFrame:
        j = task_checks(t)
        created_before = F.col("_creator").isNotNull() & (_order_key() > F.col("_creator.k"))
        exists_now = F.col("table_exists") | created_before
        is_creator = F.col("_creator").isNotNull() & (_order_key() == F.col("_creator.k"))
        table_count = F.when(F.col("table_exists"), F.size("_old_columns")).otherwise(
            F.size("_creator.cols")
        )
        error = (
            F.when(F.col("table_destination").isNull() | (F.col("table_destination") == ""), F.lit("no_table"))
            .when(~F.col("schema_exists"), F.lit("schema_missing"))
            .when(~exists_now & ~F.col("create_table"), F.lit("create_disabled"))
            .when(
                ~exists_now & ((F.col("status") != "ok") | F.col("columns_name").isNull()),
                F.lit("header_unreadable"),
            )
            .when(~exists_now & (F.col("has_blank") | F.col("has_duplicates")), F.lit("bad_header"))
            .when(F.col("status") != "ok", F.col("status"))
            .when(
                F.coalesce(F.col("columns_count") != table_count, F.lit(False)), F.lit("column_count")
            )
            .when(F.coalesce(F.col("rejected"), F.lit(0)) > 0, F.lit("rejected_rows"))
            .when(F.coalesce(F.col("records"), F.lit(0)) == 0, F.lit("zero_rows"))
        )
        status = (
            F.when(error.isNull(), F.lit("success"))
            .when(error.isin(*CREATION_ERRORS), F.lit("table_creation_error"))
            .otherwise(F.lit("file_error"))
        )
        return j.select(
            "task_id",
            "manifest_id",
            "task_order",
            "target_name",
            "schema",
            "table_destination",
            "truncate",
            "path",
            "file_id",
            "dialect",
            "delimiter",
            status.alias("status"),
            error.alias("error"),
            F.when(error.isNull(), F.col("records")).otherwise(F.lit(0)).cast("long").alias("rows_inserted"),
            is_creator.alias("creates_table"),
            F.col("table_exists").alias("table_existed"),
            F.col("_old_rows").alias("old_rows"),
            F.col("columns_name"),
        )

    return t.memo("task_outcomes", build)


def task_outcomes_view(t: LoaderTables) -> DataFrame:
    return task_outcomes(t).select("task_id", "manifest_id", "status", "error", "rows_inserted")


def run_summary(t: LoaderTables) -> DataFrame:
    """Per manifest: task counts, rows of successful tasks and COMPLETED / PARTIAL / FAILED."""
    o = task_outcomes(t)
    per = o.groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(F.col("status") == "success").alias("successful_tasks"),
        F.count_if(F.col("status") != "success").alias("failed_tasks"),
        F.sum(F.when(F.col("status") == "success", F.col("rows_inserted"))).alias("total_rows"),
    )
    mans = t.manifests.join(t.load_targets, "target_name", "left").select(
        "manifest_id", dialect_of(F.col("db_engine")).isNotNull().alias("_known")
    )
    j = mans.join(per, "manifest_id", "left")
    zero = F.lit(0).cast("long")
    known = F.col("_known")
    return j.select(
        "manifest_id",
        F.when(known, F.coalesce("total_tasks", zero)).otherwise(zero).cast("long").alias("total_tasks"),
        F.when(known, F.coalesce("successful_tasks", zero)).otherwise(zero).cast("long").alias("successful_tasks"),
        F.when(known, F.coalesce("failed_tasks", zero)).otherwise(zero).cast("long").alias("failed_tasks"),
        F.when(known, F.coalesce("total_rows", zero)).otherwise(zero).cast("long").alias("total_rows"),
        F.when(~known, F.lit("FAILED"))
        .when(F.coalesce("failed_tasks", zero) == 0, F.lit("COMPLETED"))
        .otherwise(F.lit("PARTIAL"))
        .alias("status"),
    )


def table_replay(t: LoaderTables) -> DataFrame:
    """Each task of a table with the table's row count before and after it.

    Start: ``row_count`` of an existing table, 0 for one the run creates.  A
    successful append adds its rows, a successful replace sets them.  The count
    before a task is the rows of the last earlier successful replace (or the
    start) plus the successful appends since then.
    """

    def build() -> DataFrame:
        o = task_outcomes(t).where(
            F.col("table_destination").isNotNull() & (F.col("table_destination") != "")
        )
        ok = F.col("status") == "success"
        w = Window.partitionBy(*TABLE_KEY).orderBy("manifest_id", "task_order", "task_id")
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        adds = F.when(ok & ~F.col("truncate"), F.col("rows_inserted")).otherwise(0)
        o = o.withColumn("_adds_before", F.coalesce(F.sum(adds).over(before), F.lit(0)))
        o = o.withColumn(
            "_last_replace",
            F.max(F.when(ok & F.col("truncate"), F.struct(
                "manifest_id", "task_order", "task_id", "rows_inserted", "_adds_before"
            ))).over(before),
        )
        rows_before = F.when(
            F.col("_last_replace").isNotNull(),
            F.col("_last_replace.rows_inserted")
            + F.col("_adds_before")
            - F.col("_last_replace._adds_before"),
        ).otherwise(F.coalesce(F.col("old_rows"), F.lit(0)) + F.col("_adds_before"))
        rows_after = F.when(ok & F.col("truncate"), F.col("rows_inserted")).when(
            ok, F.col("_rb") + F.col("rows_inserted")
        ).otherwise(F.col("_rb"))
        return o.withColumn("_rb", rows_before.cast("long")).select(
            "*", rows_after.cast("long").alias("_ra")
        ).withColumnRenamed("_rb", "rows_before").withColumnRenamed("_ra", "rows_after")

    return t.memo("table_replay", build)


def load_append(t: LoaderTables) -> DataFrame:
    """Successful appending tasks: table rows before, rows inserted, rows after."""
    r = table_replay(t).where(~F.col("truncate") & (F.col("status") == "success"))
    return r.select("task_id", "rows_before", "rows_inserted", "rows_after")


def load_replace(t: LoaderTables) -> DataFrame:
    """Replacing tasks: rows before, whether the replace happened, rows after."""
    r = table_replay(t).where(F.col("truncate"))
    return r.select(
        "task_id", "rows_before", (F.col("status") == "success").alias("replaced"), "rows_after"
    )


def load_new_table(t: LoaderTables) -> DataFrame:
    """Tables the run creates: one 255-character text column per header name."""
    o = task_outcomes(t).where(F.col("creates_table"))
    return o.select(
        "target_name",
        F.col("schema").alias("schema_name"),
        F.col("table_destination").alias("table_name"),
        F.col("columns_name").alias("column_names"),
        F.transform("columns_name", lambda _: F.lit("varchar(255)")).alias("column_types"),
        F.col("task_id").alias("creating_task_id"),
    )


def table_final_state(t: LoaderTables) -> DataFrame:
    """Row count of every existing or created table after all manifests run once."""
    r = table_replay(t)
    last_change = r.where(F.col("status") == "success").groupBy(*TABLE_KEY).agg(
        F.max(F.struct("manifest_id", "task_order", "task_id", "rows_after")).alias("_last")
    )
    existing = t.target_tables.select(
        "target_name",
        F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table_destination"),
        F.col("row_count"),
    )
    created = load_new_table(t).select(
        "target_name",
        F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table_destination"),
        F.lit(0).cast("long").alias("row_count"),
    )
    tables = existing.unionByName(created)
    j = tables.join(last_change, TABLE_KEY, "left")
    return j.select(
        "target_name",
        F.col("schema").alias("schema_name"),
        F.col("table_destination").alias("table_name"),
        F.coalesce(F.col("_last.rows_after"), F.col("row_count")).cast("long").alias("final_rows"),
        F.col("_last.task_id").alias("last_task_id"),
    )


def load_jdbc_summary(t: LoaderTables) -> DataFrame:
    """Per manifest: engine name, whether it ran, successful tasks and rows written."""
    o = task_outcomes(t)
    per = o.groupBy("manifest_id").agg(
        F.count_if(F.col("status") == "success").alias("tasks_ok"),
        F.sum(F.when(F.col("status") == "success", F.col("rows_inserted"))).alias("rows_written"),
    )
    eng = F.lower(F.col("db_engine"))
    engine = F.when(eng == "mysql8", F.lit("mysql")).otherwise(eng)
    known = engine.isin("postgres", "sqlserver", "mariadb", "mysql")
    mans = t.manifests.join(t.load_targets, "target_name", "left").select(
        "manifest_id", engine.alias("engine"), known.alias("_known")
    )
    j = mans.join(per, "manifest_id", "left")
    return j.select(
        "manifest_id",
        "engine",
        F.when(F.col("_known"), F.lit("ran")).otherwise(F.lit("unknown_engine")).alias("status"),
        F.when(F.col("_known"), F.coalesce("tasks_ok", F.lit(0))).otherwise(0).cast("long").alias("tasks_ok"),
        F.when(F.col("_known"), F.coalesce("rows_written", F.lit(0))).otherwise(0).cast("long").alias(
            "rows_written"
        ),
    )


# What a text value must look like to load into a typed column; anything else
# is a failed cast.  Values are trimmed first; NULL never fails.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
CAST_RULES = {
    "integer": f"v RLIKE r'^[+-]?[0-9]+$' AND try_cast(v AS INT) IS NOT NULL",
    "numeric(12,2)": "v RLIKE r'^[+-]?[0-9]{1,10}(\\.[0-9]+)?$'",
    "date": f"v RLIKE r'^{_DATE}$' AND try_to_date(v, 'yyyy-MM-dd') IS NOT NULL",
    "timestamp": f"v RLIKE r'^{_DATE}([ T]{_TIME})?$' AND try_to_date(substring(v, 1, 10), 'yyyy-MM-dd') IS NOT NULL",
}
TEXT_TYPES = ("varchar(255)", "text")


def typed_load_casts(t: LoaderTables) -> DataFrame:
    """For existing typed tables: per column, non-NULL values and values that fail the cast."""
    # Files without records have no statistics, but nothing that fails either.
    failing = record_stats(t).where(F.col("rejected") > 0).select("task_id")
    tasks = checked_tasks(t).where((F.col("status") == "ok") & F.col("table_exists")).select("task_id", F.col("old_columns"), "target_name", "schema", "table_destination")
    types = t.target_tables.select(
        "target_name",
        F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table_destination"),
        "column_types",
    )
    tasks = tasks.join(types, TABLE_KEY).join(failing, "task_id", "left_anti")
    cols = tasks.select("task_id", F.posexplode("column_types").alias("pos0", "column_type")).where(
        ~F.lower(F.regexp_replace("column_type", r"\s+", "")).isin(*TEXT_TYPES)
    )
    recs = ok_task_records(t).select("task_id", "fields").join(cols.select("task_id").distinct(), "task_id", "left_semi")
    values = recs.join(cols, "task_id").select(
        "task_id", "pos0", "column_type", F.btrim(F.get(F.col("fields"), F.col("pos0"))).alias("v")
    )
    kind = F.lower(F.regexp_replace("column_type", r"\s+", ""))
    fits = F.lit(None).cast("boolean")
    rule = None
    for name, expr in CAST_RULES.items():
        rule = (F.when(kind == name, F.expr(expr)) if rule is None else rule.when(kind == name, F.expr(expr)))
    fits = rule.otherwise(F.lit(True))
    per = values.where(F.col("v").isNotNull()).groupBy("task_id", "pos0", "column_type").agg(
        F.count(F.lit(1)).alias("non_null"), F.count_if(~fits).alias("failures")
    )
    out = cols.join(per, ["task_id", "pos0", "column_type"], "left")
    return out.select(
        "task_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "column_type",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )
