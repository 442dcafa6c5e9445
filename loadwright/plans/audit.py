"""Audit jobs: write a run's events, compact the audit trail, report one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.history import audit_events_table
from loadwright.operators.manifest import dialect_of
from loadwright.plans.load import run_load
from loadwright.sinks.saved_tables import SavedTables
from loadwright.sources.audit import EVENT_COLUMNS, parse_events
from loadwright.sources.tables import LoaderTables


def log_lines(spark, path: str) -> DataFrame:
    """The lines of a written audit log (or of all in a folder), in the form of ``audit_lines``."""
    return spark.read.text(path).select(
        F.regexp_replace(F.col("_metadata.file_path"), "/part-[^/]*$", "").alias("log_path"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_log(spark, path: str) -> DataFrame:
    """Read a written audit log back as events (line numbers follow the file order)."""
    return parse_events(log_lines(spark, path))


def write_audit_log(t: LoaderTables, store: SavedTables, log_dir: str | None = None) -> DataFrame:
    """Run every manifest and return the events of these runs, as read back from their log."""
    return read_log(t.spark, run_load(t, store, log_dir=log_dir).log_path).select(*EVENT_COLUMNS)


def audit_log_table(t: LoaderTables, out_path: str) -> DataFrame:
    """Compact all audit lines into one typed events table partitioned by event date."""
    audit_events_table(t).write.mode("overwrite").partitionBy("event_date").parquet(out_path)
    return t.spark.read.parquet(out_path).select(
        "log_path", "line_no", "event_time", "event_date", "evento", "execution_id", "file", "table_name",
        "schema", "status", "error", "rows", "duration_seconds", "detalles_json",
    )


def run_report(t: LoaderTables, store: SavedTables, manifest_id: int | None = None) -> DataFrame:
    """Run one manifest (the first with a known engine unless given) and report that
    run's events from its log, including events written without execution_id."""
    if manifest_id is None:
        known = t.manifests.join(t.load_targets, "target_name").where(dialect_of(F.col("db_engine")).isNotNull())
        manifest_id = known.agg(F.min("manifest_id")).first()[0]
    # Other manifests' files are never read.
    own = F.col("manifest_id") == F.lit(manifest_id)
    run = run_load(t.with_frames(manifests=t.manifests.where(own), load_tasks=t.load_tasks.where(own)), store)
    events = read_log(t.spark, run.log_path)
    ids = run.runs.select("execution_id")
    mine = events.join(ids, "execution_id", "left_semi").unionByName(events.where(F.col("execution_id").isNull()))
    return mine.select(*EVENT_COLUMNS)
