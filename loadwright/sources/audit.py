"""Audit log lines parsed into typed events.

Each audit line should be one JSON object ``{"timestamp", "evento", "detalles"}``.
Lines are parsed with ``try_parse_json`` (a VARIANT), so blank, truncated and
non-object lines simply drop out; payload values are read by path with
``try_variant_get``, which tolerates absent keys.  ``detalles_json`` keeps the
payload as JSON text in its original key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import paths
from loadwright.sources.tables import LoaderTables

EVENT_COLUMNS = [
    "log_path", "line_no", "event_time", "evento", "execution_id", "table_name", "detalles_json",
]

# Payload keys read into typed columns: key -> Spark type.
PAYLOAD_FIELDS = {
    "execution_id": "string",
    "file": "string",
    "path": "string",
    "schema": "string",
    "tabla": "string",
    "table": "string",
    "destination_table": "string",
    "status": "string",
    "error": "string",
    "message": "string",
    "error_type": "string",
    "rows": "bigint",
    "rows_inserted": "bigint",
    "duration_seconds": "double",
    "total_tasks": "bigint",
    "successful_tasks": "bigint",
    "failed_tasks": "bigint",
    "total_rows": "bigint",
    "total_files": "bigint",
    "files_ok": "bigint",
    "files_error": "bigint",
    "cantidad": "bigint",
}


def _get(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse audit lines (``log_path, line_no, line``) into events; non-events drop out."""
    v = F.try_parse_json(F.col("line"))
    parsed = lines.select("log_path", "line_no", "line", v.alias("_v"))
    is_object = F.startswith(F.schema_of_variant("_v"), F.lit("OBJECT"))
    evento_is_text = F.schema_of_variant(F.try_variant_get("_v", "$.evento", "variant")) == "STRING"
    parsed = parsed.where(F.col("_v").isNotNull() & is_object & F.coalesce(evento_is_text, F.lit(False)))
    raw_payload = F.from_json(F.col("line"), "detalles STRING", {"mode": "PERMISSIVE"})["detalles"]
    payload_is_object = F.startswith(
        F.schema_of_variant(F.try_variant_get("_v", "$.detalles", "variant")), F.lit("OBJECT")
    )
    cols = {k: _get(F.col("_v"), f"$.detalles.{k}", kind) for k, kind in PAYLOAD_FIELDS.items()}
    ts_text = _get(F.col("_v"), "$.timestamp", "string")
    out = parsed.select(
        "log_path",
        "line_no",
        "line",
        ts_text.try_cast("timestamp_ntz").alias("event_time"),
        _get(F.col("_v"), "$.evento", "string").alias("evento"),
        *[c.alias(k) for k, c in cols.items()],
        F.when(F.coalesce(payload_is_object, F.lit(False)), raw_payload).alias("detalles_json"),
        F.coalesce(
            _get(F.col("_v"), "$.detalles.archivos", "array<string>"), F.array().cast("array<string>")
        ).alias("archivos"),
    )
    return out.withColumns(
        {
            "table_name": F.coalesce("tabla", "table", "destination_table"),
            "folder": paths.folder_of(F.col("log_path")),
        }
    )


def audit_lines(t: LoaderTables) -> DataFrame:
    """Raw audit lines with copies of a (log_path, line_no) dropped."""
    return t.memo("audit_lines_dedup", lambda: t.audit_lines.select("log_path", "line_no", "line").distinct())


def audit_events(t: LoaderTables) -> DataFrame:
    """Every parsable event, one row per audit line (repeated lines stay separate)."""
    return t.memo("audit_events", lambda: parse_events(audit_lines(t)))


def unique_events(t: LoaderTables) -> DataFrame:
    """Events with identical line text counted once: the earliest (log_path, line_no) is kept."""

    def build() -> DataFrame:
        ev = audit_events(t)
        first = ev.groupBy("line").agg(F.min(F.struct("log_path", "line_no")).alias("_k"))
        first = first.select(F.col("_k.log_path").alias("log_path"), F.col("_k.line_no").alias("line_no"))
        return ev.join(first, ["log_path", "line_no"], "left_semi")

    return t.memo("unique_events", build)


def scan_audit_log(t: LoaderTables) -> DataFrame:
    """Audit lines as events: blank, unparsable and non-object lines are skipped."""
    return audit_events(t).select(*EVENT_COLUMNS)
