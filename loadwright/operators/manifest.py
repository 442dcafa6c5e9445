"""Manifest resolution and manifest-level checks.

A manifest is a list of tasks (one file into one table) with defaults; a target
is the database it loads into.  Resolution fills each option from the task, the
manifest default, then a built-in default, chooses the schema, normalises the
file path and maps it to the path the database server sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions import paths
from loadwright.functions.csv import ESCAPED, QUOTED, RAW
from loadwright.sources.tables import LoaderTables

ESCAPED_ENGINES = ("mariadb", "mysql", "mysql8")

RESOLVED_COLUMNS = [
    "task_id", "manifest_id", "task_order", "target_name", "path", "server_path",
    "delimiter", "encoding", "table_destination", "schema", "create_table", "truncate",
    "dialect",
]


def dialect_of(engine):
    """The file dialect a database's bulk statement reads; NULL for unknown engines."""
    e = F.lower(engine)
    return (
        F.when(e == "postgres", F.lit(QUOTED))
        .when(e == "sqlserver", F.lit(RAW))
        .when(e.isin(*ESCAPED_ENGINES), F.lit(ESCAPED))
    )


def all_tasks(t: LoaderTables) -> DataFrame:
    """Every task with its options resolved and an ``active`` flag."""

    def build() -> DataFrame:
        tasks = t.load_tasks.alias("k")
        mans = t.manifests.alias("m")
        targets = t.load_targets.alias("g")
        j = tasks.join(mans, F.col("k.manifest_id") == F.col("m.manifest_id"), "left").join(
            targets,
            F.col("m.target_name") == F.col("g.target_name"),
            "left",
        )
        path = paths.normalise_path(F.col("k.file"), F.col("m.base_dir"))
        return j.select(
            F.col("k.task_id").alias("task_id"),
            F.col("k.manifest_id").alias("manifest_id"),
            F.col("k.task_order").alias("task_order"),
            F.col("k.name").alias("name"),
            F.col("k.file").alias("file"),
            F.col("m.target_name").alias("target_name"),
            F.col("g.db_engine").alias("db_engine"),
            path.alias("path"),
            paths.map_server_path(path, F.col("g.bulk_path_host"), F.col("g.bulk_path_container")).alias(
                "server_path"
            ),
            F.coalesce(F.col("k.delimiter"), F.col("m.default_delimiter"), F.lit(";")).alias("delimiter"),
            F.coalesce(F.col("k.encoding"), F.lit("utf8")).alias("encoding"),
            F.col("k.table_destination").alias("table_destination"),
            F.when(F.col("g.default_schema").isNotNull(), F.col("g.default_schema"))
            .otherwise(F.coalesce(F.col("k.schema"), F.col("m.default_schema"), F.lit("")))
            .alias("schema"),
            F.coalesce(F.col("k.crear_tabla_si_no_existe"), F.col("m.default_create_table"), F.lit(True)).alias(
                "create_table"
            ),
            F.coalesce(F.col("k.truncate_before_load"), F.col("m.default_truncate"), F.lit(False)).alias(
                "truncate"
            ),
            dialect_of(F.col("g.db_engine")).alias("dialect"),
            F.coalesce(F.col("k.active"), F.col("m.default_active"), F.lit(False)).alias("active"),
        )

    return t.memo("all_tasks", build)


def active_tasks(t: LoaderTables) -> DataFrame:
    """Active tasks with every resolved option (internal, wider than the public view)."""
    return t.memo("active_tasks", lambda: all_tasks(t).where(F.col("active")))


def resolve_manifest(t: LoaderTables) -> DataFrame:
    """One row per active task: options filled, schema chosen, paths normalised and mapped."""
    return active_tasks(t).select(*RESOLVED_COLUMNS)


def active_files(t: LoaderTables) -> DataFrame:
    """Per manifest: number of active tasks and their file base names in task order."""
    tasks = all_tasks(t)
    per = tasks.groupBy("manifest_id").agg(
        F.count_if(F.col("active")).alias("cantidad"),
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("active"),
                    F.struct(
                        "task_order",
                        "task_id",
                        F.coalesce(paths.base_name_any_sep(F.col("file")), F.lit("")).alias("name"),
                    ),
                )
            )
        ).alias("_l"),
    )
    out = t.manifests.select("manifest_id").join(per, "manifest_id", "left")
    return out.select(
        "manifest_id",
        F.coalesce("cantidad", F.lit(0)).cast("long").alias("cantidad"),
        F.coalesce(F.transform("_l", lambda x: x["name"]), F.array().cast("array<string>")).alias(
            "archivos"
        ),
    )


def extend_manifest(t: LoaderTables) -> DataFrame:
    """Landing .csv/.txt files in a manifest's folders that it does not list yet."""
    tasks = all_tasks(t).where(F.col("path").isNotNull())
    listed_files = tasks.join(
        t.landing_files.select("path"), "path", "left_semi"
    )
    folders = listed_files.select(
        "manifest_id", paths.folder_of(F.col("path")).alias("folder")
    ).distinct()
    files = t.landing_files.where(~F.col("is_dir")).select(
        "path", paths.folder_of(F.col("path")).alias("folder")
    ).where(paths.extension(F.col("path")).isin(".csv", ".txt"))
    candidates = folders.join(files, "folder").join(
        tasks.select("manifest_id", "path"), ["manifest_id", "path"], "left_anti"
    )
    top = t.load_tasks.groupBy("manifest_id").agg(F.max("task_order").alias("_top"))
    w = Window.partitionBy("manifest_id").orderBy(F.col("path").cast("binary"))
    return (
        candidates.join(top, "manifest_id", "left")
        .select(
            "manifest_id",
            "path",
            (F.coalesce("_top", F.lit(-1)) + F.row_number().over(w)).cast("int").alias("task_order"),
            paths.base_name(F.col("path")).alias("name"),
        )
    )


def manifest_conflicts(t: LoaderTables) -> DataFrame:
    """Entries that defeat each other: a repeated file, a replace after loads of its table,
    or one table loaded with two delimiters."""
    a = active_tasks(t)
    tkey = ["manifest_id", "target_name", "schema", "table_destination"]
    w_file = Window.partitionBy("manifest_id", "path").orderBy("task_order")
    w_tab = Window.partitionBy(*tkey).orderBy("task_order")
    repeated = (
        a.where(F.col("path").isNotNull())
        .withColumn("other_task_id", F.lag("task_id").over(w_file))
        .where(F.col("other_task_id").isNotNull())
        .select("manifest_id", "task_id", F.lit("repeated_file").alias("problem"), "other_task_id")
    )
    tab = a.where(F.col("table_destination").isNotNull())
    wipes = (
        tab.withColumn("other_task_id", F.lag("task_id").over(w_tab))
        .where(F.col("truncate") & F.col("other_task_id").isNotNull())
        .select("manifest_id", "task_id", F.lit("replace_wipes").alias("problem"), "other_task_id")
    )
    # Nearest earlier task with another delimiter: the task just before the
    # current run of equal delimiters (runs found with lag, carried forward).
    prev_delim = F.lag("delimiter").over(w_tab)
    runs = tab.withColumn(
        "_run_prev",
        F.when(
            prev_delim.isNull() | ~F.equal_null(prev_delim, F.col("delimiter")),
            F.struct("task_order", F.lag("task_id").over(w_tab).alias("prev_id")),
        ),
    ).withColumn(
        "_carry",
        F.last("_run_prev", ignorenulls=True).over(
            w_tab.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    mixed = runs.where(F.col("_carry.prev_id").isNotNull()).select(
        "manifest_id",
        "task_id",
        F.lit("mixed_delimiters").alias("problem"),
        F.col("_carry.prev_id").alias("other_task_id"),
    )
    return repeated.unionByName(wipes).unionByName(mixed)


# Every task with its options resolved (DuckDB), the base of the statements below.
RESOLVED_TASKS_SQL = r"""
WITH j AS (
  SELECT k.*, m.target_name, m.base_dir, m.default_schema AS m_schema, m.default_delimiter,
         m.default_create_table, m.default_truncate, m.default_active,
         g.db_engine, g.default_schema AS g_schema, g.bulk_path_host, g.bulk_path_container,
         CASE WHEN starts_with(replace(k.file, '\', '/'), './') THEN substr(replace(k.file, '\', '/'), 3)
              ELSE replace(k.file, '\', '/') END AS p
  FROM load_tasks k
  LEFT JOIN manifests m ON m.manifest_id = k.manifest_id
  LEFT JOIN load_targets g ON g.target_name = m.target_name
), r AS (
  SELECT *,
    CASE WHEN file IS NULL OR file = '' THEN NULL
         WHEN starts_with(p, '/') OR base_dir IS NULL THEN p
         ELSE rtrim(base_dir, '/') || '/' || p END AS path,
    rtrim(bulk_path_host, '/') AS host, rtrim(bulk_path_container, '/') AS cont
  FROM j
)
SELECT task_id, manifest_id, task_order, target_name, path,
  CASE WHEN host IS NOT NULL AND cont IS NOT NULL AND host <> ''
            AND (path = host OR starts_with(path, host || '/'))
       THEN cont || substr(path, length(host) + 1) ELSE path END AS server_path,
  coalesce(delimiter, default_delimiter, ';') AS delimiter,
  coalesce(encoding, 'utf8') AS encoding,
  table_destination,
  CASE WHEN g_schema IS NOT NULL THEN g_schema ELSE coalesce(schema, m_schema, '') END AS schema,
  coalesce(crear_tabla_si_no_existe, default_create_table, true) AS create_table,
  coalesce(truncate_before_load, default_truncate, false) AS truncate,
  CASE WHEN lower(db_engine) = 'postgres' THEN 'quoted'
       WHEN lower(db_engine) = 'sqlserver' THEN 'raw'
       WHEN lower(db_engine) IN ('mariadb', 'mysql', 'mysql8') THEN 'escaped' END AS dialect,
  coalesce(active, default_active, false) AS active
FROM r
"""

# DuckDB statement of resolve_manifest, for tests.
RESOLVE_MANIFEST_SQL = f"""
SELECT task_id, manifest_id, task_order, target_name, path, server_path, delimiter, encoding,
       table_destination, schema, create_table, truncate, dialect
FROM ({RESOLVED_TASKS_SQL}) WHERE active
"""

# Lower-cased extension of a path's base name, NULL without a dot (DuckDB).
_EXT = "CASE WHEN contains(regexp_extract({p}, '[^/]*$'), '.') THEN lower('.' || regexp_extract({p}, '[^.]*$')) END"

# DuckDB statement of manifest_conflicts, for tests.
MANIFEST_CONFLICTS_SQL = f"""
WITH r AS (SELECT * FROM ({RESOLVED_TASKS_SQL}) WHERE active),
rep AS (
  SELECT manifest_id, task_id, 'repeated_file' AS problem,
         lag(task_id) OVER (PARTITION BY manifest_id, path ORDER BY task_order) AS other_task_id
  FROM r WHERE path IS NOT NULL
),
t AS (
  SELECT *, lag(task_id) OVER (PARTITION BY manifest_id, target_name, schema, table_destination
                               ORDER BY task_order) AS prev_id
  FROM r WHERE table_destination IS NOT NULL
),
wipe AS (SELECT manifest_id, task_id, 'replace_wipes' AS problem, prev_id AS other_task_id
         FROM t WHERE truncate AND prev_id IS NOT NULL),
mixed AS (
  SELECT a.manifest_id, a.task_id, 'mixed_delimiters' AS problem,
         (SELECT b.task_id FROM t b
          WHERE b.manifest_id = a.manifest_id AND b.target_name IS NOT DISTINCT FROM a.target_name
            AND b.schema IS NOT DISTINCT FROM a.schema AND b.table_destination = a.table_destination
            AND b.task_order < a.task_order AND b.delimiter <> a.delimiter
          ORDER BY b.task_order DESC LIMIT 1) AS other_task_id
  FROM t a
)
SELECT * FROM rep WHERE other_task_id IS NOT NULL
UNION ALL SELECT * FROM wipe
UNION ALL SELECT * FROM mixed WHERE other_task_id IS NOT NULL
"""

# DuckDB statement of extend_manifest, for tests.
EXTEND_MANIFEST_SQL = f"""
WITH r AS ({RESOLVED_TASKS_SQL}),
listed AS (
  SELECT DISTINCT r.manifest_id, regexp_extract(r.path, '^(.*)/[^/]*$', 1) AS folder
  FROM r JOIN landing_files f ON f.path = r.path
),
cand AS (
  SELECT DISTINCT l.manifest_id, f.path
  FROM listed l JOIN landing_files f ON regexp_extract(f.path, '^(.*)/[^/]*$', 1) = l.folder
  WHERE NOT f.is_dir AND {_EXT.format(p="f.path")} IN ('.csv', '.txt')
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.manifest_id = l.manifest_id AND r.path = f.path)
),
top AS (SELECT manifest_id, max(task_order) AS mx FROM load_tasks GROUP BY manifest_id)
SELECT c.manifest_id, c.path,
       CAST(coalesce(top.mx, -1) + row_number() OVER (PARTITION BY c.manifest_id ORDER BY c.path) AS INTEGER) AS task_order,
       regexp_extract(c.path, '[^/]*$') AS name
FROM cand c LEFT JOIN top ON top.manifest_id = c.manifest_id
"""

# DuckDB statement of active_files, for tests.
ACTIVE_FILES_SQL = r"""
SELECT m.manifest_id,
       count(k.task_id) AS cantidad,
       coalesce(list(regexp_replace(coalesce(k.file, ''), '^.*[/\\]', '') ORDER BY k.task_order)
                FILTER (WHERE k.task_id IS NOT NULL), []) AS archivos
FROM manifests m
LEFT JOIN load_tasks k
  ON k.manifest_id = m.manifest_id AND coalesce(k.active, m.default_active, false)
GROUP BY m.manifest_id
"""
