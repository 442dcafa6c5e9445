"""Per-run totals kept up to date from a stream of audit lines.

Lines may arrive late and more than once.  Identical lines count once, however far apart they
arrive, so the stream has to remember every line it has seen; it keeps 16 bytes of each, a hash,
not its text.  The totals are a streaming aggregation in complete mode.  Each micro-batch writes
them to a folder named by its id: a batch repeated after a stop replaces its own output.  The
stream's place and state live in the same progress folder, so a restart goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.audit import parse_events

AUDIT_LINE_SCHEMA = "log_path string, line_no bigint, line string"


def run_totals(events: DataFrame) -> DataFrame:
    """Per execution_id: successful loads, failures, rows and whether the run ended."""
    ev = events.where(F.col("execution_id").isNotNull())
    return ev.groupBy("execution_id").agg(
        F.count_if(F.col("evento") == "file_success").cast("long").alias("successes"),
        F.count_if(F.col("evento").isin("file_error", "table_creation_error")).cast("long").alias("failures"),
        F.coalesce(F.sum(F.when(F.col("evento") == "file_success", F.col("rows_inserted"))), F.lit(0))
        .cast("long")
        .alias("rows"),
        (F.count_if(F.col("evento").isin("process_complete", "process_failed")) > 0).alias("completed"),
    )


def stream_audit_counts(
    spark: SparkSession, source: str, progress: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count every audit line that has arrived under ``source`` (Parquet files of
    ``log_path, line_no, line``) since the last call with the same ``progress`` folder.

    Returns the totals of all lines so far.
    """
    reader = spark.readStream.schema(AUDIT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = parse_events(reader.parquet(source)).withColumn("_seen", F.unhex(F.md5("line")))
    needed = events.select("_seen", "execution_id", "evento", "rows_inserted")

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{progress}/totals/batch={batch_id}")

    query = run_totals(needed.dropDuplicates(["_seen"])).writeStream.outputMode("complete").foreachBatch(write_totals)
    query.option("checkpointLocation", f"{progress}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    totals = spark.read.parquet(f"{progress}/totals")
    return totals.where(F.col("batch") == totals.agg(F.max("batch")).first()[0]).drop("batch")
