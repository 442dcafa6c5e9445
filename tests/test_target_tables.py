"""What loads leave in the target tables: lineage, typed columns, exact names, stopped runs, measured times."""

import json

import pytest

from loadwright.plans import load
from loadwright.session import work_root
from loadwright.sinks.audit_log import now
from tests.builders import file_rows, make_tables

FILES = {
    "/in/typed.csv": b"id;day\n1;2024-01-02\nx;2024-01-03\n",
    "/in/new.csv": b"a;b\n5;6\n",
    "/in/bad.csv": b"a;b\n7;8\n9\n7;8\n",
}


def inputs(spark, files=FILES):
    listing, lines = file_rows(files)

    def task(i, file, table, schema):
        return (i, 1, i, None, file, ";", "utf-8", table, schema, True, False, True)

    return make_tables(
        spark,
        load_targets=[("pg", "postgres", None, None, None, "INFO")],
        manifests=[(1, "m", "pg", "/in", None, ";", True, False, True)],
        load_tasks=[task(1, "typed.csv", "typed", "s"), task(2, "new.csv", "t", "s"), task(3, "new.csv", "t", "S"), task(4, "bad.csv", "broken", "s")],
        landing_files=listing,
        landing_lines=lines,
        target_tables=[
            (1, "pg", "s", "typed", ["id", "day"], ["integer", "date"], 0),
            (2, "pg", "S", "t", ["a", "b"], ["varchar(255)", "varchar(255)"], 4),
        ],
    )


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(dict)
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Session)
