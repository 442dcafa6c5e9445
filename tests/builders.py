"""Build small loader input tables in a test, with exact bytes for every file."""

from __future__ import annotations

from datetime import datetime

from loadwright.sources.tables import LoaderTables

SCHEMAS = {
    "load_targets": "target_name string, db_engine string, default_schema string, bulk_path_host string, "
    "bulk_path_container string, log_level string",
    "manifests": "manifest_id bigint, manifest_name string, target_name string, base_dir string, "
    "default_schema string, default_delimiter string, default_create_table boolean, "
    "default_truncate boolean, default_active boolean",
    "load_tasks": "task_id bigint, manifest_id bigint, task_order int, name string, file string, "
    "delimiter string, encoding string, table_destination string, schema string, "
    "crear_tabla_si_no_existe boolean, truncate_before_load boolean, active boolean",
    "landing_files": "file_id bigint, path string, is_dir boolean, readable boolean, "
    "modified_at timestamp_ntz, final_newline boolean",
    "landing_lines": "file_id bigint, line_no bigint, raw binary",
    "target_tables": "table_id bigint, target_name string, schema_name string, table_name string, "
    "column_names array<string>, column_types array<string>, row_count bigint",
    "audit_lines": "log_path string, line_no bigint, line string",
}

WHEN = datetime(2024, 5, 1, 12, 0, 0)


def file_rows(files: dict[str, bytes | None], first_id: int = 1):
    """Listing and line rows for files given as whole contents (None: a directory)."""
    listing, lines = [], []
    for i, (path, content) in enumerate(files.items()):
        fid = first_id + i
        if content is None:
            listing.append((fid, path, True, True, WHEN, None))
            continue
        parts = content.split(b"\n")
        final_nl = content.endswith(b"\n")
        if final_nl:
            parts = parts[:-1]
        if content == b"":
            parts = []
        listing.append((fid, path, False, True, WHEN, final_nl if parts else None))
        lines += [(fid, n, bytearray(p)) for n, p in enumerate(parts)]
    return listing, lines


def make_tables(spark, chunk_lines: int = 1 << 20, **rows) -> LoaderTables:
    frames = {}
    for name, schema in SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return LoaderTables.from_frames(spark, frames, chunk_lines=chunk_lines)
