"""Near-duplicate landing files: MinHash signatures, banding, then exact Jaccard.

Each file is the set of its distinct data lines (after line 0, final CR
removed, blank lines skipped), each line represented by a 64-bit hash.  A file's
signature is the minimum of ``NUM_HASHES`` salted hashes over its lines; the
signature is cut into bands, and files sharing a band value become candidate
pairs.  With 32 bands of 4 rows, a pair with Jaccard 0.9 is missed with
probability below 1e-14.  Candidates then get their exact Jaccard from the
line sets, and pairs at or above ``threshold`` are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.sources.tables import LoaderTables

NUM_HASHES = 128
BAND_ROWS = 4


def file_line_sets(t: LoaderTables) -> DataFrame:
    """Distinct (file_id, line hash) of every file's data lines."""
    lines = t.lines.where(F.col("line_no") != 0)
    body = F.when(F.hex(F.substring("raw", -1, 1)) == "0D", F.expr("substring(raw, 1, octet_length(raw) - 1)")).otherwise(
        F.col("raw")
    )
    lines = lines.select("file_id", body.alias("b")).where(F.octet_length("b") > 0)
    return lines.select("file_id", F.xxhash64("b").alias("h")).distinct()


def overlapping_files(t: LoaderTables, threshold: float = 0.8) -> DataFrame:
    """Pairs of landing files whose data line sets have Jaccard >= ``threshold``."""
    sets = file_line_sets(t)
    sizes = sets.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    seeds = F.sequence(F.lit(0), F.lit(NUM_HASHES - 1))
    mins = (
        sets.select("file_id", F.explode(F.transform(seeds, lambda i: F.struct(i.alias("i"), F.xxhash64("h", i).alias("v")))).alias("s"))
        .groupBy("file_id", "s.i")
        .agg(F.min("s.v").alias("m"))
    )
    bands = mins.withColumn("band", F.floor(F.col("i") / BAND_ROWS)).groupBy("file_id", "band").agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "m")))).alias("bucket")
    )
    a = bands.alias("a")
    b = bands.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.file_id") < F.col("b.file_id")))
        .select(F.col("a.file_id").alias("file_a"), F.col("b.file_id").alias("file_b"))
        .distinct()
    )
    # Exact intersection sizes for the candidates only.
    inter = (
        candidates.join(sets.withColumnRenamed("file_id", "file_a"), "file_a")
        .join(sets.withColumnRenamed("file_id", "file_b"), ["file_b", "h"], "left_semi")
        .groupBy("file_a", "file_b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    j = (
        inter.join(sizes.withColumnRenamed("file_id", "file_a").withColumnRenamed("n", "na"), "file_a")
        .join(sizes.withColumnRenamed("file_id", "file_b").withColumnRenamed("n", "nb"), "file_b")
        .withColumn("jaccard", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter")))
    )
    return j.where(F.col("jaccard") >= threshold).select("file_a", "file_b", F.col("jaccard").cast("double"))
