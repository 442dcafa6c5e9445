"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each statement reads the input tables as views named after them.  The test
suite compares the Spark jobs with these statements.
"""

from __future__ import annotations

from loadwright.operators.history import (
    DAILY_LOAD_VOLUME_SQL,
    ERROR_BREAKDOWN_SQL,
    LATEST_LOG_SQL,
    LOAD_THROUGHPUT_SQL,
    RUN_EVENT_COUNTS_SQL,
)
from loadwright.operators.files import CHECK_PATHS_SQL, FILE_STATS_SQL
from loadwright.operators.manifest import (
    ACTIVE_FILES_SQL,
    EXTEND_MANIFEST_SQL,
    MANIFEST_CONFLICTS_SQL,
    RESOLVE_MANIFEST_SQL,
)

ORACLE_SQL = {
    "resolve_manifest": RESOLVE_MANIFEST_SQL,
    "active_files": ACTIVE_FILES_SQL,
    "extend_manifest": EXTEND_MANIFEST_SQL,
    "manifest_conflicts": MANIFEST_CONFLICTS_SQL,
    "check_paths": CHECK_PATHS_SQL,
    "file_stats": FILE_STATS_SQL,
    "latest_log": LATEST_LOG_SQL,
    "run_event_counts": RUN_EVENT_COUNTS_SQL,
    "error_breakdown": ERROR_BREAKDOWN_SQL,
    "load_throughput": LOAD_THROUGHPUT_SQL,
    "daily_load_volume": DAILY_LOAD_VOLUME_SQL,
}
