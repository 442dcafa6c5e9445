"""Ready-to-run jobs: each takes a Spark session and the folder of input tables.

The folder holds the loader's tables as ``<name>.parquet`` (targets, manifests,
tasks, the landing listing and lines, existing target tables, audit lines).
Jobs that write (loads, exports, logs, streams) put their output under a fresh
folder in the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import (
    families,
    files,
    history,
    manifest,
    models,
    outcomes,
    profile,
    scans,
    similarity,
    targets,
)
from loadwright.plans import audit as audit_plans
from loadwright.plans import load as load_plans
from loadwright.plans import profile as profile_plans
from loadwright.plans import quarantine as quarantine_plans
from loadwright.plans import reruns, typed
from loadwright.session import configure, new_run_folder
from loadwright.sinks.saved_tables import SavedTables
from loadwright.sources import audit
from loadwright.sources.tables import LoaderTables
from loadwright.streaming import audit as audit_stream
from loadwright.streaming import landing as landing_stream


def tables(spark: SparkSession, folder: str) -> LoaderTables:
    configure(spark)
    return LoaderTables(spark, folder)


# Manifest and file checks ---------------------------------------------------

def resolve_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.resolve_manifest(tables(spark, folder))


def active_files(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.active_files(tables(spark, folder))


def extend_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.extend_manifest(tables(spark, folder))


def manifest_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.manifest_conflicts(tables(spark, folder))


def check_paths(spark: SparkSession, folder: str) -> DataFrame:
    return files.check_paths(tables(spark, folder))


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_stats(tables(spark, folder))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_headers(tables(spark, folder))


def header_name_check(spark: SparkSession, folder: str) -> DataFrame:
    return files.header_name_check(tables(spark, folder))


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    return files.file_line_stats(tables(spark, folder))


def encoding_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return files.encoding_mismatch(tables(spark, folder))


def delimiter_sniff(spark: SparkSession, folder: str) -> DataFrame:
    return files.delimiter_sniff(tables(spark, folder))


def detect_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return files.detect_encoding(tables(spark, folder))


def approx_row_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return files.approx_row_estimate(tables(spark, folder))


def check_targets(spark: SparkSession, folder: str) -> DataFrame:
    return targets.check_targets(tables(spark, folder))


def check_column_count(spark: SparkSession, folder: str) -> DataFrame:
    return targets.check_column_count(tables(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return targets.schema_drift(tables(spark, folder))


def header_families(spark: SparkSession, folder: str) -> DataFrame:
    return families.header_families(tables(spark, folder))


def overlapping_files(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.overlapping_files(tables(spark, folder))


# Scans ------------------------------------------------------------------------

def scan_csv_quoted(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_csv_quoted(tables(spark, folder))


def scan_csv_raw(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_csv_raw(tables(spark, folder))


def scan_csv_escaped(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_csv_escaped(tables(spark, folder))


def scan_csv_lossy(spark: SparkSession, folder: str) -> DataFrame:
    return scans.scan_csv_lossy(tables(spark, folder))


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return scans.file_row_counts(tables(spark, folder))


def multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    return scans.multiline_records(tables(spark, folder))


# Checks, outcomes and table state ----------------------------------------------

def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.check_rows(tables(spark, folder))


def task_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.task_outcomes_view(tables(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.run_summary(tables(spark, folder))


def _new_store(t: LoaderTables) -> SavedTables:
    """A fresh store that starts from the tables listed in ``t``."""
    return SavedTables.create(t.spark, new_run_folder(t.spark, "targets"), t.target_tables)


def _loaded(spark: SparkSession, folder: str) -> LoaderTables:
    """The input tables after all their manifests were loaded into target tables."""
    t = tables(spark, folder)
    load_plans.run_load(t, _new_store(t))
    return t


def load_new_table(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.load_new_table(_loaded(spark, folder))


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.load_append(_loaded(spark, folder))


def load_replace(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.load_replace(_loaded(spark, folder))


def table_final_state(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.table_final_state(tables(spark, folder))


def typed_load_casts(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.typed_load_casts(tables(spark, folder))


def load_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.load_jdbc_summary(tables(spark, folder))


# Profiles -----------------------------------------------------------------------

def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.file_profile(tables(spark, folder)).drop("manifest_id")


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_summary(tables(spark, folder))


def column_detail(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_detail(tables(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(tables(spark, folder))


def column_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_type_inference(tables(spark, folder))


def value_width_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_width_report(tables(spark, folder))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_values(tables(spark, folder))


def value_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_length_quantiles(tables(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_records(tables(spark, folder))


def quality_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_rule_counts(tables(spark, folder))


def export_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_plans.export_profile(tables(spark, folder), new_run_folder(spark, "export"))


def profile_run(spark: SparkSession, folder: str) -> DataFrame:
    return profile_plans.profile_run(tables(spark, folder), new_run_folder(spark, "profile"))


# Load jobs ------------------------------------------------------------------------

def run_load(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return load_plans.run_load_result(load_plans.run_load(t, _new_store(t)))


def load_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return load_plans.lineage_records(load_plans.run_load(t, _new_store(t)))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quarantine_plans.quarantine_load(t, _new_store(t))[1]


def rerun_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run all manifests, then again in a new session on the tables that the first run left."""
    t = tables(spark, folder)
    store = _new_store(t)
    first = load_plans.run_load(t, store, profiled=False).store.version
    later = spark.newSession()
    second = load_plans.run_load(tables(later, folder), SavedTables(later, store.root), profiled=False).store.version
    return reruns.growth(SavedTables(spark, store.root), store.version, first, second)


def undo_run(spark: SparkSession, folder: str, manifest_id: int | None = None) -> DataFrame:
    t = tables(spark, folder)
    return reruns.undo_run(load_plans.run_load(t, _new_store(t), profiled=False), manifest_id)[1]


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reruns.incremental_load(t, _new_store(t))[1]


def resume_load(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reruns.resume_load(t, _new_store(t))[1]


def typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return typed.typed_tables(load_plans.run_load(t, _new_store(t), profiled=False).store)[1]


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audit_plans.run_report(t, _new_store(t))


def write_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return audit_plans.write_audit_log(t, _new_store(t))


def audit_log_table(spark: SparkSession, folder: str) -> DataFrame:
    return audit_plans.audit_log_table(tables(spark, folder), new_run_folder(spark, "audit-table"))


# Audit trail ----------------------------------------------------------------------

def scan_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return audit.scan_audit_log(tables(spark, folder))


def filter_execution(spark: SparkSession, folder: str, execution_id: str | None = None) -> DataFrame:
    return history.filter_execution(tables(spark, folder), execution_id)


def latest_log(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_log(tables(spark, folder))


def latest_log_report(spark: SparkSession, folder: str, execution_id: str | None = None) -> DataFrame:
    return history.latest_log_report(tables(spark, folder), execution_id)


def file_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.file_history(tables(spark, folder))


def process_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.process_history(tables(spark, folder))


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    return history.unfinished_runs(tables(spark, folder))


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    return history.resume_stopped_run(tables(spark, folder))


def error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return history.error_breakdown(tables(spark, folder))


def load_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return history.load_throughput(tables(spark, folder))


def slowest_loads_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return history.slowest_loads_topk(tables(spark, folder), k)


def daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_load_volume(tables(spark, folder))


def table_load_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.table_load_history(tables(spark, folder))


def row_count_change(spark: SparkSession, folder: str) -> DataFrame:
    return history.row_count_change(tables(spark, folder))


def rerun_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    return history.rerun_duplicate_loads(tables(spark, folder))


def late_audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_audit_lines(tables(spark, folder))


def run_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.run_event_counts(tables(spark, folder))


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    return history.reconcile_loads(tables(spark, folder))


def check_logged_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return history.check_logged_summaries(tables(spark, folder))


def load_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.load_duration_model(tables(spark, folder))


def task_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.task_failure_model(tables(spark, folder))


# Streams --------------------------------------------------------------------------

def _as_stream_source(folder: str, name: str) -> str:
    """A file-stream path for a table: a glob matching ``<name>.parquet`` (a file or a
    folder of files), so the stream source does not need a directory."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_audit_counts(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """``progress`` is a folder that keeps the stream's place from call to call."""
    source = _as_stream_source(folder, "audit_lines")
    return audit_stream.stream_audit_counts(configure(spark), source, progress or new_run_folder(spark, "audit-stream"))


def stream_landing_load(
    spark: SparkSession, folder: str, progress: str | None = None, store: SavedTables | None = None
) -> DataFrame:
    """``progress`` and ``store`` keep the stream's place and the target tables from call to call."""
    t = tables(spark, folder)
    source = _as_stream_source(folder, "landing_lines")
    return landing_stream.stream_landing_load(t, store or _new_store(t), source, progress or new_run_folder(spark, "landing-stream"))[1]
