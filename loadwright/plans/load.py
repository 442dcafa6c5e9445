"""The load job: check every task, load its file, profile the files, log the run.

``run_load`` runs every manifest once (one ``execution_id`` per manifest):

1. All files are parsed once and their records written to the store of target tables
   (``SavedTables``), where they belong to no table yet.  Each record is checked on the way.
2. The outcome of every task is decided from those checks.
3. One new version of the table list creates the missing tables and names the loads that
   succeeded: appends add to their table, replaces drop what came before.  Until then no
   table has changed, and a failed task never changes one.
4. The files are profiled, and the run's events are appended to the audit log.

Times in the events are measured: a load starts when the records begin to be written, its
duration runs until its last file was finished, and it succeeds when it is published.
Only small facts about runs and tables come to the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.manifest import dialect_of
from loadwright.operators.outcomes import TABLE_KEY, dealt_task_records, record_problem, task_outcomes
from loadwright.operators.profile import PROFILE_COLUMNS, column_detail, file_profile
from loadwright.session import new_run_folder
from loadwright.sinks.audit_log import event, instant, now, write_events
from loadwright.sinks.export import write_csv
from loadwright.sinks.saved_tables import SavedTables
from loadwright.sources.landing import checked_tasks, file_headers, per_task_broadcast
from loadwright.sources.tables import LoaderTables

OUTCOME_COLUMNS = ["manifest_id", "task_id", "task_order", "status", "error", "rows_inserted"]


def uuid_text(seed: Column) -> Column:
    """A UUID-formatted identifier derived from ``seed`` (deterministic, one per seed)."""
    h = F.md5(seed)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def manifest_runs(t: LoaderTables, run: str) -> DataFrame:
    """One run per manifest: manifest_id, execution_id, and ``failure`` if it cannot run."""
    engine = F.col("db_engine")
    return t.manifests.join(t.load_targets, "target_name", "left").select(
        "manifest_id",
        uuid_text(F.concat(F.lit(run), F.lit(":"), F.col("manifest_id").cast("string"))).alias("execution_id"),
        F.when(
            dialect_of(engine).isNull(), F.concat(F.lit("Unsupported database engine: "), F.coalesce(engine, F.lit("NULL")))
        ).alias("failure"),
    )


@dataclass
class LoadRun:
    """What a run did: outcomes per task, runs per manifest, its log, and the tables after it."""

    outcomes: DataFrame
    runs: DataFrame
    log_path: str
    store: SavedTables
    name: str


def _kept(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def write_records(
    t: LoaderTables, store: SavedTables, runs: DataFrame, name: str, started: datetime, set_aside: bool = False
) -> DataFrame:
    """Parse the file of every task that can be read, and write its records with their origin.

    Returns one row per task: records, those that make its load fail, and when the last of its
    files was finished.  With ``set_aside``, records that would fail are kept with their text
    and counted as ``quarantined`` instead, and so are those with bytes invalid in their encoding.
    """
    tasks = checked_tasks(t).where("status = 'ok'").select("task_id", "manifest_id", "path").join(runs, "manifest_id")
    width = file_headers(t).agg(F.max("columns_count")).first()[0] or 1
    problem = record_problem(F.col("dialect"), F.col("n_fields"), F.col("header_count"), F.col("fields"))
    if set_aside:
        problem = F.coalesce(problem, F.when(~F.col("valid"), F.lit("bad_encoding")))
    records = dealt_task_records(t).join(per_task_broadcast(t, tasks.select("task_id", "execution_id", "path")), "task_id")
    written = store.write_records(
        name,
        records.select(
            "task_id",
            "first_line_no",
            problem.alias("_problem"),
            *([F.when(problem.isNotNull(), F.col("raw_text")).alias("_raw_text")] if set_aside else []),
            F.col("execution_id").alias("_execution_id"),
            F.col("path").alias("_source_file"),
            instant(started).alias("_load_timestamp"),
            *[F.get("fields", F.lit(i)).alias(f"c{i + 1}") for i in range(width)],
        ),
    )
    bad = F.count_if(F.col("_problem").isNotNull())
    return written.groupBy("task_id").agg(
        (F.count_if(F.col("_problem").isNull()) if set_aside else F.count(F.lit(1))).alias("records"),
        (F.lit(0).cast("long") if set_aside else bad).alias("rejected"),
        (bad if set_aside else F.lit(None).cast("long")).alias("quarantined"),
        F.max("written_at").cast("timestamp_ntz").alias("written_at"),
    )


def table_changes(outcomes: DataFrame, runs: DataFrame, name: str) -> DataFrame:
    """What the successful tasks, and those that create a table, do to each table."""
    ok = F.col("status") == "success"
    order = F.struct("manifest_id", "task_order", "task_id")
    last_replace = F.max(F.when(ok & F.col("truncate"), order)).over(Window.partitionBy(*TABLE_KEY))
    o = outcomes.where(ok | F.col("creates_table")).join(runs.select("manifest_id", "execution_id"), "manifest_id")
    o = o.withColumn("_last", last_replace)
    stays = ok & (F.col("_last").isNull() | (order >= F.col("_last")))
    load = F.struct(
        F.lit(name).alias("run"), "task_id", "execution_id", F.col("rows_inserted").cast("long").alias("records")
    )
    return o.groupBy(*TABLE_KEY).agg(
        F.max(F.when(F.col("creates_table"), F.col("columns_name"))).alias("new_columns"),
        F.max(F.col("_last").isNotNull()).alias("replace"),
        F.transform(
            F.sort_array(F.collect_list(F.when(stays, F.struct(order.alias("k"), load.alias("l"))))), lambda x: x["l"]
        ).alias("new_loads"),
    ).withColumnsRenamed({"schema": "schema_name", "table_destination": "table_name"})


def load_events(outcomes: DataFrame, runs: DataFrame, times: dict[str, datetime]) -> DataFrame:
    """Events of the runs and their tasks.

    ``outcomes`` carries ``written_at`` and ``quarantined``.  ``times`` has started, writing, decided and
    published.  Changes to tables carry the time of publication, in the order they apply.
    """
    x, table, schema, f = (F.col(c) for c in ("execution_id", "table_destination", "schema", "path"))
    writing, decided, published = (instant(times[k]) for k in ("writing", "decided", "published"))
    ok, no_table = F.col("status") == "success", F.col("status") == "table_creation_error"
    seconds = lambda start, end: F.round(F.timestamp_diff("MICROSECOND", start, end) / 1e6, 6)
    finished = F.greatest(F.coalesce("written_at", writing), writing)
    seq = F.col("task_order") * 10
    about = {"execution_id": x, "file": f, "destination_table": table, "schema": schema}
    per_task = F.array(
        F.when(no_table, event("table_creation_error", decided, seq, execution_id=x, file=f, table=table, schema=schema, error=F.col("error")))
        .when(F.col("creates_table"), event("table_created", published, seq, execution_id=x, tabla=table, schema=schema))
        .otherwise(event("table_already_exists", writing, seq, execution_id=x, tabla=table, schema=schema)),
        F.when(~no_table, event("file_start", writing, seq + 1, **about)),
        F.when(ok & F.col("truncate"), event("table_truncated", published, seq + 2, execution_id=x, table=table, schema=schema)),
        F.when(
            ok,
            event(
                "file_success", published, seq + 3, **about,
                rows_inserted=F.col("rows_inserted"), rows_quarantined=F.col("quarantined"),
                duration_seconds=seconds(writing, finished),
            ),
        ).when(
            ~no_table,
            event("file_error", decided, seq + 3, **about, error=F.col("error"), duration_seconds=seconds(writing, decided)),
        ),
    )
    tasks = outcomes.join(runs, "manifest_id").select(
        "execution_id", F.explode(F.filter(per_task, lambda e: e.isNotNull())).alias("e")
    )
    return tasks.unionByName(
        runs.select("execution_id", event("process_start", instant(times["started"]), F.lit(-1), execution_id=x).alias("e"))
    )


def end_events(outcomes: DataFrame, runs: DataFrame, started: datetime, ended: datetime) -> DataFrame:
    """The last event of each run: its totals, or why it could not run."""
    x, at, last, zero = F.col("execution_id"), instant(ended), F.lit(2**62), F.lit(0).cast("long")
    totals = outcomes.groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "success").alias("ok"), F.sum("rows_inserted").alias("rows")
    )
    r = runs.join(totals, "manifest_id", "left").withColumns({c: F.coalesce(c, zero) for c in ("n", "ok", "rows")})
    done = event(
        "process_complete", at, last, execution_id=x,
        status=F.when(F.col("n") == F.col("ok"), F.lit("COMPLETED")).otherwise(F.lit("PARTIAL")),
        total_tasks=F.col("n"), successful_tasks=F.col("ok"), failed_tasks=F.col("n") - F.col("ok"), total_rows=F.col("rows"),
        duration_seconds=F.lit((ended - started).total_seconds()),
    )
    failed = event("process_failed", at, last, execution_id=x, error=F.col("failure"))
    return r.select("execution_id", F.when(F.col("failure").isNotNull(), failed).otherwise(done).alias("e"))


def profile_events(runs: DataFrame, profile: DataFrame, started: datetime, ended: datetime) -> DataFrame:
    """pipeline_init, one event per profiled file, and pipeline_summary, per manifest run."""
    p = profile.join(runs, "manifest_id")
    x, begin, end = F.col("execution_id"), instant(started), instant(ended)
    seq = F.row_number().over(Window.partitionBy("manifest_id").orderBy("task_id"))
    per_file = p.select(
        "execution_id",
        F.when(
            F.col("valid_csv"),
            event("file_analysis_metadata", end, seq, execution_id=x, rows=F.col("rows_count"), file=F.col("file_name")),
        )
        .when(
            F.col("error") == "file_not_found",
            event("file_not_found", end, seq, execution_id=x, status=F.lit("not_found"), path=F.col("file_path")),
        )
        .otherwise(
            event(
                "analysis_error", end, seq, execution_id=x, error_type=F.col("error"),
                message=F.col("analysis_error"), file=F.col("file_name"), status=F.lit("error"),
            )
        )
        .alias("e"),
    )
    totals = p.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("rows_count"), F.lit(0)).alias("rows"),
        F.count_if("valid_csv").alias("ok"),
        F.sort_array(F.collect_list(F.struct("task_id", "file_name"))).alias("_files"),
    )
    names = F.transform("_files", lambda s: s["file_name"])
    per_run = F.array(
        event("pipeline_init", begin, F.lit(2**61), execution_id=x, status=F.lit("started"), cantidad=F.col("n"), archivos=names),
        event(
            "pipeline_summary", end, F.lit(2**61), execution_id=x, total_files=F.col("n"), total_rows=F.col("rows"),
            files_ok=F.col("ok"), files_error=F.col("n") - F.col("ok"), duration_seconds=F.lit((ended - started).total_seconds()),
        ),
    )
    return per_file.unionByName(totals.select("execution_id", F.explode(per_run).alias("e")))


def export_profile_files(profile: DataFrame, detail: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the profile (without column names) and the column detail, replacing earlier output."""
    p_path, d_path = f"{out_dir}/profile", f"{out_dir}/profile_detail"
    write_csv(profile.select(*[c for c in PROFILE_COLUMNS if c != "columns_name"]), p_path)
    write_csv(detail, d_path)
    return p_path, d_path


def run_load(
    t: LoaderTables,
    store: SavedTables,
    runs: DataFrame | None = None,
    log_dir: str | None = None,
    profiled: bool = True,
    set_aside: bool = False,
) -> LoadRun:
    """Run every manifest of ``t`` once, into ``store``; see the module docstring.

    The tables of ``store`` take the place of ``t.target_tables``; nothing may have been
    derived from ``t`` yet.  ``runs`` names the runs (see ``manifest_runs``), ``log_dir`` the
    folder for the audit log, by default ``logs`` beside the tables.  With ``set_aside``, bad
    records do not make a load fail but are left out of it.
    """
    times, name = {"started": now()}, uuid.uuid4().hex
    work = new_run_folder(t.spark, "load")
    t.override("target_tables", store.target_tables())
    runs = _kept(runs if runs is not None else manifest_runs(t, name), work, "runs")
    checked_tasks(t)
    times["writing"] = now()
    stats = _kept(write_records(t, store, runs, name, times["started"], set_aside), work, "written")
    t.override("record_stats", stats)
    outcomes = _kept(task_outcomes(t).join(runs.select("manifest_id"), "manifest_id", "left_semi"), work, "outcomes")
    t.override("task_outcomes", outcomes)
    times["decided"] = now()
    store = store.loaded(table_changes(outcomes, runs, name))
    times["published"] = now()
    events = load_events(outcomes.join(stats.select("task_id", "written_at", "quarantined"), "task_id", "left"), runs, times)
    if profiled:
        profile = _kept(file_profile(t).join(runs.select("manifest_id"), "manifest_id", "left_semi"), work, "profile_table")
        export_profile_files(profile, column_detail(t).join(profile.select("task_id"), "task_id", "left_semi"), f"{work}/export")
        events = events.unionByName(profile_events(runs, profile, times["published"], now()))
    events = events.unionByName(end_events(outcomes, runs, times["started"], now()))
    log_path = write_events(events, log_dir or f"{store.root}/logs", times["started"])
    return LoadRun(outcomes, runs, log_path, store, name)


def run_load_result(run: LoadRun) -> DataFrame:
    """The run's per-task result: manifest, task, order, status, error, rows inserted."""
    return run.outcomes.select(*OUTCOME_COLUMNS)


def lineage_records(run: LoadRun) -> DataFrame:
    """Every record that a successful task of the run loaded, with its run, source file and load time.

    Records that a later task of the run replaced are included.
    """
    spark, root = run.store.spark, run.store.root
    ok = run.outcomes.where("status = 'success'").select(
        "task_id", "target_name", F.col("schema").alias("schema_name"), F.col("table_destination").alias("table_name"), F.size("columns_name").alias("_n")
    )
    rows = spark.read.parquet(f"{root}/records/run={run.name}")
    cells = [c for c in rows.columns if c.startswith("c") and c[1:].isdigit()]
    return rows.join(ok, "task_id").select(
        "target_name", "schema_name", "table_name",
        F.col("_source_file").alias("source_file"),
        "first_line_no",
        F.col("task_id").cast("long"),
        F.slice(F.array(*cells), F.lit(1), F.col("_n")).alias("fields"),
        F.col("_execution_id").alias("execution_id"),
        F.col("_load_timestamp").alias("load_time"),
    )
