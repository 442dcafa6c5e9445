"""Compare the members of LSH buckets or candidate groups without hot tasks.

A group is cut into blocks of bounded size and each pair of blocks becomes one task's
work.  Tasks return links as a spanning forest (at most one row per member and block
pair), never as all pairs, so output grows with the members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import new_run_folder

BLOCK = 256
#: Bits of the filter of ``likely_rows``, at most a million broadcast rows of 64 bits.
SLOTS = 1 << 26


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared work folder and read back.

    Spark then knows their size before it plans a join, and moves no texts to meet a few keys.
    """
    rows.write.parquet(folder := new_run_folder(rows.sparkSession, "rows"))
    return rows.sparkSession.read.parquet(folder)


def likely_rows(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` but for most whose ``columns`` are not in ``keys``, without moving any.

    A join with ``keys`` must follow, which drops the false hits.  The filter has a fixed size;
    with very many keys it lets more rows pass.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(SLOTS))
    bit = F.expr("shiftleft(1L, cast(_slot % 64 AS int))")
    words = keys.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64")).join(F.broadcast(stored(words)), "_word")
    return marked.where(F.col("_bits").bitwiseAND(bit) != 0).select(rows.columns)


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Members of buckets that hold two items or more: (grp, n, id) from (id, buckets).

    ``id`` must be distinct.  Of buckets with the same members only one is kept, so a
    pair of texts that agree in many bands is compared once.
    """
    # Both uses of the rows read one shuffle; a hot bucket adds two numbers a member to its task.
    # The filter, which the join would add to its own side only, keeps the two uses alike.
    rows = buckets.select(F.explode("buckets").alias("grp"), "id").where("grp is not null").repartition("grp")
    sizes = rows.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    kept = sizes.where("n > 1").groupBy("n", "low", "members").agg(F.min("grp").alias("grp"))
    return rows.join(kept.select("grp", "n"), "grp")


def in_blocks(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal (grp, n, id, ...) out to pairs of blocks: adds ``pair``, ``side`` (the member's
    own block) and ``alone`` (whether the pair is one block with itself)."""
    count = F.ceil(F.col("n") / F.lit(block)).cast("long")
    own = members.withColumn("_blocks", count).withColumn("side", F.pmod(F.xxhash64("id", "grp"), "_blocks"))
    other = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return other.withColumns(
        {
            "pair": F.least("side", "_other") * F.col("_blocks") + F.greatest("side", "_other"),
            "alone": F.col("side") == F.col("_other"),
        }
    ).drop("_blocks", "_other", "n")


def sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row indexes of the two blocks of a pair; the same rows twice where both are one."""
    if table["alone"][0].as_py():
        return np.arange(len(table)), np.arange(len(table))
    side = table["side"].to_numpy()
    return np.flatnonzero(side == side.min()), np.flatnonzero(side != side.min())


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest member linked to each of ``size`` members by the links a[i] - b[i]."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new[root]]
        if (new == root).all():
            break
        root = new
    return root
