"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import new_run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b; any one orderable type) with the
    smallest node of its component.

    Returns (id, component), one row per node.  Edges with a NULL end are ignored and
    an empty table gives no rows.

    Large-star and small-star steps alternate until the edges stop changing, which
    takes a number of rounds logarithmic in the longest path.  A step is one minimum
    per node (combined before the shuffle, so a node with very many edges is no
    burden) joined back to the edges.  Each round is written to the shared work
    folder: plans stay short, and a lost executor costs at most one round.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    valid = edges.where("a is not null and b is not null")
    nodes = stored(valid.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    current, before = nodes.where("a <> b"), None
    turn = 0
    while (now := state(current)) != before:
        before = now
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), f"large-{turn}")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(low.select("a", F.col("m").alias("b")))
        current = stored(small.where("a <> b").distinct(), f"small-{turn}")
        turn += 1
    roots = nodes.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return roots.join(current.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
