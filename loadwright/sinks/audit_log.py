"""Audit trail writer: a run's events as UTF-8 JSON lines, one object per line.

Every object is ``{"timestamp": ISO text, "evento": name, "detalles": {...}}``
with the loader's event names and payload keys.  Events are built as one
DataFrame (``explode`` of per-task event arrays) and appended in one write per
run, into a folder named ``log_YYYYMMDD_HHMMSS.json`` under the log directory.
Unlike older logs, every payload carries ``execution_id``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload keys in the order they are written; absent (NULL) keys are omitted.
DETAIL_FIELDS = [
    ("execution_id", "string"),
    ("file", "string"),
    ("path", "string"),
    ("tabla", "string"),
    ("table", "string"),
    ("destination_table", "string"),
    ("schema", "string"),
    ("status", "string"),
    ("error_type", "string"),
    ("message", "string"),
    ("error", "string"),
    ("rows", "bigint"),
    ("rows_inserted", "bigint"),
    ("rows_quarantined", "bigint"),
    ("cantidad", "bigint"),
    ("archivos", "array<string>"),
    ("total_files", "bigint"),
    ("total_rows", "bigint"),
    ("files_ok", "bigint"),
    ("files_error", "bigint"),
    ("total_tasks", "bigint"),
    ("successful_tasks", "bigint"),
    ("failed_tasks", "bigint"),
    ("duration_seconds", "double"),
]


def event(evento: str, at: Column, seq: Column, **details: Column) -> Column:
    """One event as a struct ``(at, seq, evento, detalles)``; unknown keys are rejected.

    ``at`` is when it happened; events of the same instant are written in order of ``seq``.
    """
    names = {n for n, _ in DETAIL_FIELDS}
    bad = set(details) - names
    if bad:
        raise ValueError(f"unknown payload keys: {sorted(bad)}")
    payload = F.struct(
        *[
            (details[n] if n in details else F.lit(None)).cast(kind).alias(n)
            for n, kind in DETAIL_FIELDS
        ]
    )
    return F.struct(
        at.cast("timestamp_ntz").alias("at"), seq.cast("long").alias("seq"), F.lit(evento).alias("evento"), payload.alias("detalles")
    )


def now() -> datetime:
    """The current time in UTC, the zone that the jobs' sessions use, without zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def instant(at: datetime) -> Column:
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def log_name(started: datetime) -> str:
    return started.strftime("log_%Y%m%d_%H%M%S.json")


def write_events(events: DataFrame, log_dir: str, started: datetime) -> str:
    """Append events (columns ``execution_id`` and ``e``, see ``event``) as JSON lines.

    Lines are in order of run, time and ``seq``.  Returns the written log path.
    """
    path = f"{log_dir.rstrip('/')}/{log_name(started)}"
    value = F.to_json(
        F.struct(
            F.date_format("e.at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"), F.col("e.evento"), F.col("e.detalles")
        )
    )
    lines = events.select("execution_id", F.col("e.at").alias("at"), F.col("e.seq").alias("seq"), value.alias("value"))
    lines.orderBy("execution_id", "at", "seq").select("value").write.mode("append").text(path)
    return path
