"""Mix sources to target weights by Sainte-Laguë apportionment of equal word blocks.

Each source's documents are laid end to end in a seeded order, in shards of bounded size,
and cut into blocks of equally many words.  Every source gets an integer number of blocks by
highest quotients, dealt on to its shards the same way.  A shard that must give more than it
has is read whole once or twice first; the rest comes from evenly spaced blocks behind a
seeded start.

Sources are weighted 1, 2, 3, repeating in code-point order with NULL last, and share as many
words as there are.  No source is read more than three times; what that leaves over is shared
again by weight.  Documents without words take part with size 0.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import new_run_folder

BLOCK_WORDS = 128
SHARD_WORDS = 1 << 24
MOST_REPEATS = 3
SPACE = r"[\x20\x09-\x0D]+"


def apportion(shares: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: seat after seat goes to the highest share / (2 * seats held + 1)."""
    total = float(sum(shares))
    if not total or seats <= 0:
        return [0] * len(shares)
    # All quotients above 1 / (2 * divisor) are won for certain while they are no more than the seats.
    divisor = total / seats * (1 + len(shares) / seats)
    held = np.floor(np.array(shares) / divisor + 0.5).astype(int)
    while held.sum() > seats:
        divisor *= 1.01
        held = np.floor(np.array(shares) / divisor + 0.5).astype(int)
    queue = [(-s / (2 * int(h) + 1), i) for i, (s, h) in enumerate(zip(shares, held, strict=True)) if s > 0]
    heapq.heapify(queue)
    out = [int(h) for h in held]
    for _ in range(seats - sum(out)):
        _, i = queue[0]
        out[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * out[i] + 1), i))
    return out


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Words for each source: shares of the total by weight, ``MOST_REPEATS`` times its size at most."""
    out, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if MOST_REPEATS * sizes[i] <= unit * weights[i]}
        for i in full or free:
            out[i] = float(MOST_REPEATS * sizes[i]) if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        free = free - full if full else set()
    return out


def mixed(docs: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, whole, spans) of every row of ``docs``.

    ``taken`` counts the words that the mix takes: the document ``whole`` times, and once more
    the word ranges [start, end) in ``spans``.  Only one row for each source and shard passes
    through the driver.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    folder = new_run_folder(spark, "mixing")
    docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sources = sorted(
        ((r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
        key=lambda x: (x[0] is None, x[0] or ""),
    )
    goals = targets([n for _, n in sources], [1.0 + i % 3 for i in range(len(sources))])
    plan = [(s, n, t, max(1, -(-n // shard_words))) for (s, n), t in zip(sources, goals, strict=True)]
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, shards long")
    sharded = sized.join(plan, sized.source.eqNullSafe(plan.source)).drop(plan.source)
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))

    shards: dict[str | None, list[tuple[int, int]]] = {s: [] for s, _ in sources}
    for r in sharded.groupBy("source", "shard").agg(F.sum("size").alias("n")).orderBy("shard").collect():
        shards[r.source].append((r.shard, r.n))
    blocks = apportion(goals, round(sum(goals) / block_words))
    quotas = []
    for (source, _), blocks_of_source in zip(sources, blocks, strict=True):
        own = apportion([n for _, n in shards[source]], blocks_of_source)
        for (shard, n), quota in zip(shards[source], own, strict=True):
            take, cut = min(quota * block_words, MOST_REPEATS * n), max(1, -(-n // block_words))
            whole = take // n if n else 0
            quotas.append((source, shard, n, cut, whole, round((take - whole * n) * cut / n) if n else 0))
    quotas = spark.createDataFrame(quotas, "source string, shard long, n long, cut long, whole long, chosen long")

    keys = sharded.source.eqNullSafe(quotas.source) & (sharded.shard == quotas.shard)
    line = sharded.join(quotas, keys).drop(quotas.source, quotas.shard)
    line.createOrReplaceTempView(view := f"mixing_{folder[-12:]}")
    out = spark.sql(
        f"""
        WITH placed AS (
          SELECT *, sum(size) OVER (PARTITION BY source, shard ORDER BY xxhash64(doc_id, {int(seed)}, 'order'), doc_id, size
                                    ROWS UNBOUNDED PRECEDING) - size AS start,
                 pmod(xxhash64(source, shard, {int(seed)}), cut) AS turn
          FROM {view}),
        blocks AS (
          SELECT *, CASE WHEN size = 0 THEN array() ELSE transform(
              filter(sequence(((start + 1) * cut - 1) div n, ((start + size) * cut - 1) div n),
                     b -> pmod((b + turn) * chosen, cut) < chosen),
              b -> struct(greatest(b * n div cut - start, 0L) AS start, least((b + 1) * n div cut - start, size) AS end)) END AS spans
          FROM placed)
        SELECT doc_id, source, size, source_size, target,
               whole * size + aggregate(spans, 0L, (t, x) -> t + x.end - x.start) AS taken, whole, spans
        FROM blocks"""
    )
    spark.catalog.dropTempView(view)
    return out


def mixed_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "whole", "spans"
    )


def _taken_text(text: Column) -> Column:
    """``text`` as often as ``whole`` says, then its word ranges in ``spans``; each on new lines."""
    pieces = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))

    def ranges(words: Column) -> Column:
        def one(span: Column, i: Column) -> Column:
            follows = (i > 0) & (F.get("spans", i - 1)["end"] == span["start"])
            part = F.array_join(F.slice(words, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")), "")
            return F.concat(F.when((i == 0) | follows, "").otherwise("\n"), part)

        return F.array_join(F.transform("spans", one), "")

    # The array of one element keeps the text from being split anew for each range.
    cut = F.when(F.size("spans") > 0, F.transform(F.array(pieces), ranges)).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(F.array_repeat(text, F.col("whole").cast("int")), cut), "\n")


def mixed_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` that the mix takes words of, with taken, whole and spans.

    ``text`` holds the words that the mix takes, repeated ones as often as it takes them;
    ``n_chars`` is counted anew where a text changes.  Rows are told apart by doc_id and text,
    so rows without doc_id take part like others.
    """
    key = F.xxhash64("doc_id", F.col("text").cast("string"))
    plan = mixed(docs.withColumn("doc_id", key), seed).where("taken > 0")
    plan = plan.select(F.col("doc_id").alias("_row"), "taken", "whole", "spans").dropDuplicates(["_row"])
    out = docs.drop("taken", "whole", "spans").withColumn("_row", key).join(plan, "_row").drop("_row")
    same = (F.col("whole") == 1) & (F.size("spans") == 0)
    columns = out.columns
    out = out.withColumn("_taken", F.when(same, F.col("text")).otherwise(_taken_text(F.col("text").cast("string"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("_taken")).cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.col("_taken")).select(columns)
