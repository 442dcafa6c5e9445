"""The loader's input tables, read lazily from one folder of Parquet files.

``LoaderTables`` bundles the inputs (targets, manifests, tasks, the landing
folder listing and its raw lines, existing target tables, raw audit lines) and
memoises derived DataFrames, so an operator that is used twice in one plan is
the same DataFrame object and Spark can reuse its exchanges.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "load_targets",
    "manifests",
    "load_tasks",
    "landing_files",
    "landing_lines",
    "target_tables",
    "audit_lines",
)

# Lines per chunk for ordered scans (see loadwright.functions.ordered).  A chunk
# is the most rows any window over file lines holds in one task.
DEFAULT_CHUNK_LINES = 1 << 17


class LoaderTables:
    """Input tables of one loader deployment, read from ``folder/<name>.parquet``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chunk_lines: int = DEFAULT_CHUNK_LINES,
        frames: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.chunk_lines = int(chunk_lines)
        self._frames = dict(frames or {})
        self._memo: dict[str, Any] = {}

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: dict[str, DataFrame], chunk_lines: int = DEFAULT_CHUNK_LINES
    ) -> "LoaderTables":
        """Bundle DataFrames built elsewhere (for example in a test or a stream batch)."""
        return cls(spark, "", chunk_lines, frames)

    def with_frames(self, **frames: DataFrame) -> "LoaderTables":
        """The same inputs with some tables replaced, and nothing derived yet."""
        return LoaderTables(self.spark, self.folder, self.chunk_lines, self._frames | frames)

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def memo(self, key: str, build: Callable[[], Any]) -> Any:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def override(self, key: str, value: Any) -> None:
        """Replace a derived frame (for example with its materialised copy)."""
        self._memo[key] = value

    @property
    def load_targets(self) -> DataFrame:
        return self.memo("load_targets", lambda: self.table("load_targets"))

    @property
    def manifests(self) -> DataFrame:
        return self.memo("manifests", lambda: self.table("manifests"))

    @property
    def load_tasks(self) -> DataFrame:
        return self.memo("load_tasks", lambda: self.table("load_tasks"))

    @property
    def landing_files(self) -> DataFrame:
        return self.memo("landing_files", lambda: self.table("landing_files"))

    @property
    def target_tables(self) -> DataFrame:
        return self.memo("target_tables", lambda: self.table("target_tables"))

    @property
    def audit_lines(self) -> DataFrame:
        return self.memo("audit_lines", lambda: self.table("audit_lines"))

    @property
    def lines(self) -> DataFrame:
        """Landing lines, one row per (file_id, line_no), with their ``chunk``.

        The lines stay where they were read.  Only ordered scans shuffle them, by
        (file_id, chunk), so that a large file spreads over many tasks.
        """

        def build() -> DataFrame:
            raw = self.table("landing_lines").select("file_id", "line_no", "raw")
            chunked = raw.withColumn(
                "chunk", F.floor(F.col("line_no") / F.lit(self.chunk_lines)).cast("long")
            )
            return chunked

        return self.memo("lines", build)

    def line_parts(self) -> int:
        """Partitions for an ordered scan of the lines: about one chunk each, and work for every core."""
        n = self.memo("n_lines", lambda: self.table("landing_lines").count())
        return max(self.spark.sparkContext.defaultParallelism, -(-n // DEFAULT_CHUNK_LINES))

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Like ``lines`` but only for the files in ``files`` (a frame with file_id),
        selected before the shuffle so other files are never moved."""
        raw = self.table("landing_lines").select("file_id", "line_no", "raw")
        raw = raw.join(files.select("file_id").distinct(), "file_id", "left_semi")
        chunked = raw.withColumn("chunk", F.floor(F.col("line_no") / F.lit(self.chunk_lines)).cast("long"))
        return chunked


def read_tables(spark: SparkSession, folder: str, **kwargs: Any) -> LoaderTables:
    return LoaderTables(spark, folder, **kwargs)
