"""Families of task files: connected components of shared tables and identical headers.

Tasks are linked when they load the same (target, schema, table) or have the
same header list (names lower-cased).  Families are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.components import connected_components
from loadwright.sources.landing import file_headers, task_files
from loadwright.sources.tables import LoaderTables

def header_families(t: LoaderTables) -> DataFrame:
    heads = file_headers(t).select("task_id", "columns_name")
    tasks = task_files(t).select("task_id", "target_name", "schema", "table_destination")
    nodes = heads.join(tasks, "task_id")
    by_table = nodes.where(F.col("table_destination").isNotNull()).select(
        "task_id", F.concat(F.lit("t"), F.to_json(F.array("target_name", "schema", "table_destination"))).alias("g")
    )
    by_header = nodes.select(
        "task_id", F.concat(F.lit("h"), F.to_json(F.transform("columns_name", lambda x: F.lower(x)))).alias("g")
    )
    members = by_table.unionByName(by_header)
    # Each member is linked to the smallest task of its groups.
    first = members.groupBy("g").agg(F.min("task_id").alias("b"))
    labels = connected_components(members.join(first, "g").select(F.col("task_id").alias("a"), "b"))
    labels = labels.select(F.col("id").alias("task_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "label").select(
        "task_id", F.col("label").alias("family_id"), F.col("family_size").cast("long")
    )
