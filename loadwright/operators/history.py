"""Analytics over the audit trail: runs, file loads, failures, throughput and replays.

Everything starts from the parsed events (``loadwright.sources.audit``).  Where
a question says identical lines count once, ``unique_events`` keeps the
earliest copy of each line text.  Ordered questions (a table's row count over
time, the previous load of a file) use the two-level scans of
``loadwright.functions.ordered`` with the event's day as the chunk, so a table
or file with a huge history is never one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions import paths
from loadwright.functions.ordered import prefix_last, prefix_reset_sum
from loadwright.sources.audit import EVENT_COLUMNS, audit_events, audit_lines, unique_events
from loadwright.sources.tables import LoaderTables

FAILURE_EVENTS = ("file_error", "table_creation_error", "process_failed", "analysis_error", "file_not_found")
EVENT_ORDER = ["event_time", "log_path", "line_no"]
PROCESS_END_EVENTS = ("process_complete", "process_failed")


def _day() -> Column:
    return F.coalesce(F.to_date("event_time"), F.lit("1970-01-01").cast("date"))


def filter_execution(t: LoaderTables, execution_id: str | None = None) -> DataFrame:
    """Events of one execution (exact match), or all events when none is given."""
    ev = audit_events(t).select(*EVENT_COLUMNS)
    if execution_id is None:
        return ev
    return ev.where(F.col("execution_id") == F.lit(execution_id))


def latest_log(t: LoaderTables) -> DataFrame:
    """Per log folder: the log whose file name sorts last (binary order) and its line count."""
    lines = audit_lines(t)
    per_log = lines.groupBy("log_path").agg(F.count(F.lit(1)).alias("lines"))
    per_log = per_log.withColumns(
        {"folder": paths.folder_of(F.col("log_path")), "_name": paths.base_name(F.col("log_path"))}
    )
    best = per_log.groupBy("folder").agg(
        F.max(F.struct(F.col("_name").cast("binary").alias("n"), "log_path", "lines")).alias("_b")
    )
    return best.select("folder", F.col("_b.log_path").alias("log_path"), F.col("_b.lines").cast("long").alias("lines"))


def latest_log_report(t: LoaderTables, execution_id: str | None = None) -> DataFrame:
    """Events of the latest log of each folder, optionally of one execution only."""
    latest = latest_log(t).select("log_path")
    ev = audit_events(t).join(latest, "log_path", "left_semi")
    if execution_id is not None:
        ev = ev.where(F.col("execution_id") == F.lit(execution_id))
    return ev.select("folder", "log_path", "line_no", "event_time", "evento", "execution_id")


def file_history(t: LoaderTables) -> DataFrame:
    """One row per logged file load outcome (identical lines once)."""

    def build() -> DataFrame:
        ev = unique_events(t).where(F.col("evento").isin("file_success", "file_error"))
        ok = F.col("evento") == "file_success"
        return ev.select(
            "log_path",
            "line_no",
            "execution_id",
            "file",
            "destination_table",
            "schema",
            F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
            F.when(ok, F.col("rows_inserted")).alias("rows_inserted"),
            "duration_seconds",
            F.when(~ok, F.col("error")).alias("error"),
            "event_time",
        )

    return t.memo("file_history", build)


def successful_loads(t: LoaderTables) -> DataFrame:
    return file_history(t).where(F.col("status") == "success")


def process_history(t: LoaderTables) -> DataFrame:
    """One row per run with a process_start: start, end, final status and logged counts."""
    ev = unique_events(t).where(F.col("execution_id").isNotNull())
    starts = ev.where(F.col("evento") == "process_start").groupBy("execution_id").agg(
        F.min(F.struct("event_time", "log_path", "line_no")).alias("_s")
    )
    ends = ev.where(F.col("evento").isin(*PROCESS_END_EVENTS)).groupBy("execution_id").agg(
        F.max(
            F.struct(
                "event_time",
                "log_path",
                "line_no",
                F.when(F.col("evento") == "process_failed", F.lit("FAILED"))
                .otherwise(F.col("status"))
                .alias("status"),
            )
        ).alias("_e")
    )
    completes = ev.where(F.col("evento") == "process_complete").groupBy("execution_id").agg(
        F.max(
            F.struct(
                "event_time", "log_path", "line_no", "total_tasks", "successful_tasks", "failed_tasks", "total_rows"
            )
        ).alias("_c")
    )
    j = starts.join(ends, "execution_id", "left").join(completes, "execution_id", "left")
    return j.select(
        "execution_id",
        F.col("_s.event_time").alias("started_at"),
        F.col("_e.event_time").alias("ended_at"),
        F.col("_e.status").alias("status"),
        F.col("_c.total_tasks").alias("total_tasks"),
        F.col("_c.successful_tasks").alias("successful_tasks"),
        F.col("_c.failed_tasks").alias("failed_tasks"),
        F.col("_c.total_rows").alias("total_rows"),
        F.col("_s.log_path").alias("log_path"),
    )


def unfinished_runs(t: LoaderTables) -> DataFrame:
    """Runs that started but logged neither completion nor failure, with their last event."""
    ev = audit_events(t).where(F.col("execution_id").isNotNull())
    per = ev.groupBy("execution_id").agg(
        F.min(F.when(F.col("evento") == "process_start", F.col("event_time"))).alias("started_at"),
        F.count_if(F.col("evento") == "process_start").alias("_starts"),
        F.count_if(F.col("evento").isin(*PROCESS_END_EVENTS)).alias("_ends"),
        F.max(F.struct("event_time", "log_path", "line_no", "evento")).alias("_last"),
        F.count_distinct("line").alias("events"),
    )
    return per.where((F.col("_starts") > 0) & (F.col("_ends") == 0)).select(
        "execution_id",
        "started_at",
        F.col("_last.event_time").alias("last_event_time"),
        F.col("_last.evento").alias("last_evento"),
        F.col("events").cast("long"),
    )


def resume_stopped_run(t: LoaderTables) -> DataFrame:
    """For runs that never finished: files whose load started but has no recorded outcome."""
    ev = unique_events(t).where(F.col("execution_id").isNotNull())
    finished = ev.where(F.col("evento").isin(*PROCESS_END_EVENTS)).select("execution_id").distinct()
    started = ev.where(F.col("evento") == "process_start").select("execution_id").distinct()
    stopped = started.join(finished, "execution_id", "left_anti")
    run_ev = ev.join(stopped, "execution_id", "left_semi")
    begun = run_ev.where(F.col("evento") == "file_start")
    outcome = run_ev.where(F.col("evento").isin("file_success", "file_error")).select(
        "execution_id", "file"
    ).distinct()
    pending = begun.join(outcome, ["execution_id", "file"], "left_anti")
    return pending.groupBy("execution_id", "file", "destination_table", "schema").agg(
        F.min("event_time").alias("started_at")
    )


def error_breakdown(t: LoaderTables) -> DataFrame:
    """Logged failures by event and error text, with the runs and files they touched."""
    ev = unique_events(t).where(F.col("evento").isin(*FAILURE_EVENTS))
    ev = ev.withColumn("error_text", F.coalesce("error", "message", "status")).withColumn(
        "_file", F.coalesce("file", "path")
    )
    return ev.groupBy("evento", F.col("error_text").alias("error")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("execution_id").alias("runs"),
        F.count_distinct("_file").alias("files"),
    ).select("evento", "error", F.col("events").cast("long"), F.col("runs").cast("long"), F.col("files").cast("long"))


def load_throughput(t: LoaderTables) -> DataFrame:
    """Per destination table: successful loads, rows, seconds and rows per second."""
    s = successful_loads(t)
    per = s.groupBy("schema", "destination_table").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("rows_inserted").alias("rows"),
        F.sum("duration_seconds").alias("seconds"),
    )
    return per.select(
        "schema",
        "destination_table",
        F.col("loads").cast("long"),
        F.col("rows").cast("long"),
        F.col("seconds").cast("double"),
        F.when(F.col("seconds") > 0, F.col("rows") / F.col("seconds")).cast("double").alias("rows_per_second"),
    )


def slowest_loads_topk(t: LoaderTables, k: int = 10) -> DataFrame:
    """The k slowest logged file loads by duration (ties by log_path, then line_no)."""
    h = file_history(t).where(F.col("duration_seconds").isNotNull())
    order = [F.col("duration_seconds").desc(), F.col("log_path").asc(), F.col("line_no").asc()]
    top = h.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "log_path",
        "line_no",
        "execution_id",
        "file",
        "destination_table",
        "status",
        "rows_inserted",
        "duration_seconds",
    )


def daily_load_volume(t: LoaderTables) -> DataFrame:
    """Rows and loads per calendar day and destination table."""
    s = successful_loads(t).withColumn("day", F.to_date("event_time"))
    return s.groupBy("day", "destination_table").agg(
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.sum("rows_inserted").cast("long").alias("rows"),
        F.count_distinct("execution_id").cast("long").alias("runs"),
    )


def table_load_history(t: LoaderTables) -> DataFrame:
    """Replay each table's loads in time order: truncates reset, successes add."""
    ev = unique_events(t).where(F.col("evento").isin("table_truncated", "file_success"))
    ev = ev.withColumn("_day", _day())
    keys = ["schema", "table_name"]
    replay = prefix_reset_sum(
        ev,
        keys,
        EVENT_ORDER,
        "_day",
        F.when(F.col("evento") == "file_success", F.col("rows_inserted")).otherwise(F.lit(0)),
        F.col("evento") == "table_truncated",
        "running_rows",
    )
    return replay.where(F.col("evento") == "file_success").select(
        "log_path",
        "line_no",
        "schema",
        "table_name",
        "execution_id",
        "event_time",
        "rows_inserted",
        F.col("running_rows").cast("long"),
    )


def row_count_change(t: LoaderTables, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Loads whose row count differs sharply from the previous load of the same file and table."""
    s = successful_loads(t).withColumn("_day", _day())
    keys = ["file", "destination_table"]
    s = prefix_last(
        s, keys, EVENT_ORDER, "_day", F.struct(F.col("rows_inserted").cast("long").alias("r")), "_prev"
    )
    s = s.where(F.col("_prev").isNotNull()).withColumn("previous_rows", F.col("_prev.r"))
    ratio = F.when(F.col("previous_rows") != 0, F.col("rows_inserted") / F.col("previous_rows"))
    return s.select(
        "log_path",
        "line_no",
        "file",
        "destination_table",
        "previous_rows",
        "rows_inserted",
        ratio.cast("double").alias("ratio"),
        (ratio.isNull() | (ratio < low) | (ratio > high)).alias("flagged"),
    )


def rerun_duplicate_loads(t: LoaderTables) -> DataFrame:
    """Files appended again to the same table in a later run without a truncate in between."""
    ev = unique_events(t).withColumn("_day", _day())
    order_key = F.struct(*EVENT_ORDER)
    truncs = ev.where(F.col("evento") == "table_truncated").select(
        F.col("table_name").alias("destination_table"), "schema", "execution_id", "event_time", "log_path",
        "line_no", "_day", F.lit("t").alias("_kind"), F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("bigint").alias("rows_inserted"),
    )
    loads = ev.where(F.col("evento") == "file_success").select(
        "destination_table", "schema", "execution_id", "event_time", "log_path", "line_no", "_day",
        F.lit("l").alias("_kind"), "file", "rows_inserted",
    )
    timeline = truncs.unionByName(loads)
    table_keys = ["destination_table", "schema"]
    # Last truncate of the table by any run, and by the load's own run, before each row.
    timeline = prefix_last(
        timeline, table_keys, EVENT_ORDER, "_day", F.when(F.col("_kind") == "t", order_key), "_trunc_any"
    )
    timeline = prefix_last(
        timeline,
        [*table_keys, "execution_id"],
        EVENT_ORDER,
        "_day",
        F.when(F.col("_kind") == "t", order_key),
        "_trunc_own",
    )
    loads = timeline.where(F.col("_kind") == "l")
    loads = prefix_last(
        loads,
        ["file", *table_keys],
        EVENT_ORDER,
        "_day",
        F.struct(order_key.alias("k"), "execution_id", "rows_inserted"),
        "_earlier",
    )
    dup = loads.where(
        F.col("_trunc_own").isNull()
        & F.col("_earlier").isNotNull()
        & (F.col("_trunc_any").isNull() | (F.col("_trunc_any") < F.col("_earlier.k")))
    )
    return dup.select(
        "log_path",
        "line_no",
        "file",
        "destination_table",
        "schema",
        "execution_id",
        F.col("_earlier.execution_id").alias("earlier_execution_id"),
        F.least("rows_inserted", F.col("_earlier.rows_inserted")).cast("long").alias("duplicated_rows"),
    )


def late_audit_lines(t: LoaderTables) -> DataFrame:
    """Lines written after a later-timestamped line of the same file, or outside their run's log."""
    ev = audit_events(t).where(F.col("event_time").isNotNull())
    # Within a log file, the latest event_time among earlier lines (two levels:
    # chunks of line numbers).
    ev = ev.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(1 << 20)))
    w = Window.partitionBy("log_path", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_max_in", F.max("event_time").over(w))
    chunk_max = ev.groupBy("log_path", "_chunk").agg(F.max("event_time").alias("_cm"))
    chunk_max = chunk_max.select(
        "log_path",
        "_chunk",
        F.max("_cm")
        .over(Window.partitionBy("log_path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_max_before"),
    )
    ev = ev.join(chunk_max, ["log_path", "_chunk"], "left")
    earlier_max = F.greatest("_max_in", "_max_before")
    run_start = audit_events(t).where(
        (F.col("evento") == "process_start") & F.col("execution_id").isNotNull()
    ).groupBy("execution_id").agg(F.min(F.struct("event_time", "log_path", "line_no")).alias("_s"))
    ev = ev.join(run_start, "execution_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.coalesce(earlier_max > F.col("event_time"), F.lit(False)), F.lit("out_of_order")),
            F.when(
                F.col("_s").isNotNull() & (F.col("_s.log_path") != F.col("log_path")), F.lit("other_file")
            ),
        )
    )
    return ev.select(
        "log_path", "line_no", "execution_id", "evento", "event_time", reasons.alias("reasons")
    ).where(F.size("reasons") > 0)


def run_event_counts(t: LoaderTables) -> DataFrame:
    """Per run and event kind: lines (repeats included) and distinct line texts."""
    ev = audit_events(t).where(F.col("execution_id").isNotNull())
    return ev.groupBy("execution_id", "evento").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("line").cast("long").alias("distinct_lines"),
    )


def reconcile_loads(t: LoaderTables) -> DataFrame:
    """Per run and file name: rows inserted versus rows profiled, where they differ."""
    loads = successful_loads(t).select(
        "execution_id", paths.base_name(F.col("file")).alias("file_name"), "rows_inserted"
    ).groupBy("execution_id", "file_name").agg(F.sum("rows_inserted").alias("inserted"))
    prof = (
        unique_events(t)
        .where(F.col("evento") == "file_analysis_metadata")
        .select("execution_id", paths.base_name(F.col("file")).alias("file_name"), "rows")
        .groupBy("execution_id", "file_name")
        .agg(F.sum("rows").alias("profiled"))
    )
    j = loads.join(prof, ["execution_id", "file_name"])
    return j.where(~F.equal_null(F.col("inserted"), F.col("profiled"))).select(
        "execution_id",
        "file_name",
        F.col("inserted").cast("long"),
        F.col("profiled").cast("long"),
        (F.col("profiled") - F.col("inserted")).cast("long").alias("difference"),
    )


def check_logged_summaries(t: LoaderTables) -> DataFrame:
    """Recompute each completed run's counts from its file events and compare with its summary."""
    ev = unique_events(t).where(F.col("execution_id").isNotNull())
    per = ev.groupBy("execution_id").agg(
        F.count_if(F.col("evento") == "file_success").alias("successful"),
        F.count_if(F.col("evento").isin("file_error", "table_creation_error")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("evento") == "file_success", F.col("rows_inserted"))), F.lit(0)).alias("rows"),
    )
    logged = ev.where(F.col("evento") == "process_complete").groupBy("execution_id").agg(
        F.max(F.struct("event_time", "log_path", "line_no", "successful_tasks", "failed_tasks", "total_rows")).alias("_c")
    )
    j = logged.join(per, "execution_id", "left")
    out = j.select(
        "execution_id",
        F.coalesce("successful", F.lit(0)).cast("long").alias("successful"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("_c.successful_tasks").alias("logged_successful"),
        F.col("_c.failed_tasks").alias("logged_failed"),
        F.col("_c.total_rows").alias("logged_rows"),
    )
    same = (
        F.equal_null(F.col("successful"), F.col("logged_successful"))
        & F.equal_null(F.col("failed"), F.col("logged_failed"))
        & F.equal_null(F.col("rows"), F.col("logged_rows"))
    )
    return out.withColumn("matches", same)


def audit_events_table(t: LoaderTables) -> DataFrame:
    """All events as one typed table (the rows ``audit_log_table`` writes)."""
    ev = audit_events(t)
    return ev.select(
        "log_path",
        "line_no",
        "event_time",
        F.to_date("event_time").alias("event_date"),
        "evento",
        "execution_id",
        F.coalesce("file", "path").alias("file"),
        "table_name",
        "schema",
        "status",
        "error",
        F.coalesce("rows_inserted", "rows").alias("rows"),
        "duration_seconds",
        "detalles_json",
    )


# Audit lines as events in DuckDB: copies dropped, JSON objects with a text evento.
_EVENTS_CTE = r"""
WITH l AS (SELECT DISTINCT log_path, line_no, line FROM audit_lines),
j AS (SELECT log_path, line_no, line, try_cast(line AS JSON) AS j FROM l),
ev AS (
  SELECT log_path, line_no, line,
         try_cast(j ->> '$.timestamp' AS TIMESTAMP) AS event_time,
         j ->> '$.evento' AS evento,
         j ->> '$.detalles.execution_id' AS execution_id,
         j ->> '$.detalles.file' AS file,
         j ->> '$.detalles.path' AS path,
         j ->> '$.detalles.schema' AS schema,
         j ->> '$.detalles.destination_table' AS destination_table,
         j ->> '$.detalles.error' AS error,
         j ->> '$.detalles.message' AS message,
         j ->> '$.detalles.status' AS status,
         try_cast(j ->> '$.detalles.rows_inserted' AS BIGINT) AS rows_inserted,
         try_cast(j ->> '$.detalles.duration_seconds' AS DOUBLE) AS duration_seconds
  FROM j
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.evento') = 'VARCHAR'
),
u AS (
  SELECT * FROM ev
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY log_path, line_no) = 1
)
"""

# DuckDB statements of the audit analytics, for tests.
RUN_EVENT_COUNTS_SQL = _EVENTS_CTE + r"""
SELECT execution_id, evento, count(*) AS lines, count(DISTINCT line) AS distinct_lines
FROM ev WHERE execution_id IS NOT NULL GROUP BY execution_id, evento
"""

ERROR_BREAKDOWN_SQL = _EVENTS_CTE + r"""
SELECT evento, coalesce(error, message, status) AS error, count(*) AS events,
       count(DISTINCT execution_id) AS runs, count(DISTINCT coalesce(file, path)) AS files
FROM u
WHERE evento IN ('file_error', 'table_creation_error', 'process_failed', 'analysis_error', 'file_not_found')
GROUP BY 1, 2
"""

LOAD_THROUGHPUT_SQL = _EVENTS_CTE + r"""
SELECT schema, destination_table, count(*) AS loads, sum(rows_inserted) AS rows,
       sum(duration_seconds) AS seconds,
       CASE WHEN sum(duration_seconds) > 0 THEN sum(rows_inserted) / sum(duration_seconds) END AS rows_per_second
FROM u WHERE evento = 'file_success'
GROUP BY schema, destination_table
"""

DAILY_LOAD_VOLUME_SQL = _EVENTS_CTE + r"""
SELECT CAST(event_time AS DATE) AS day, destination_table, count(*) AS loads,
       sum(rows_inserted) AS rows, count(DISTINCT execution_id) AS runs
FROM u WHERE evento = 'file_success'
GROUP BY 1, 2
"""

LATEST_LOG_SQL = r"""
WITH l AS (SELECT DISTINCT log_path, line_no, line FROM audit_lines),
c AS (
  SELECT log_path, count(*) AS lines,
         regexp_extract(log_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(log_path, '[^/]*$', 0) AS name
  FROM l GROUP BY log_path
)
SELECT folder, log_path, lines FROM c
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY name DESC) = 1
"""
