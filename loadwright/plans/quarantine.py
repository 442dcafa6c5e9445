"""Quarantine load: load the good records of each file and set the bad ones aside.

Instead of failing a whole file, each record is checked on its own: a wrong field count, a
dangling escape, a value over 255 characters, or bytes invalid in the declared encoding.  Good
records go into the target tables, bad ones to a quarantine table with their reason and text,
and the log counts both per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.plans.load import LoadRun, run_load
from loadwright.sinks.saved_tables import SavedTables
from loadwright.sources.tables import LoaderTables


def quarantine_load(t: LoaderTables, store: SavedTables) -> tuple[LoadRun, DataFrame]:
    """Run every manifest; returns the run and its bad records: (task_id, first_line_no, reason, raw_text)."""
    run = run_load(t, store, set_aside=True, profiled=False)
    spark, path = t.spark, f"{run.store.root}/quarantine/run={run.name}"
    written = spark.read.schema("first_line_no bigint, _problem string, _raw_text string, task_id bigint").parquet(
        f"{run.store.root}/records/run={run.name}"
    )
    written.where("_problem is not null").selectExpr("task_id", "first_line_no", "_problem AS reason", "_raw_text AS raw_text").write.parquet(path)
    return run, spark.read.parquet(path)
