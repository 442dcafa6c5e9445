"""Target databases reached through Spark's JDBC data source.

A target's engine picks the JDBC URL form and driver; ``mysql8`` is an alias of
``mysql``.  Creating a table passes ``createTableColumnTypes`` so every header
column becomes ``VARCHAR(255)``; a replace uses ``truncate`` so the table
definition is kept.  JDBC appends bind by column name, so rows are renamed to
the table's columns first (a positional load).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Engine name -> (JDBC URL prefix, driver class, identifier quote).
ENGINES = {
    "postgres": ("jdbc:postgresql://", "org.postgresql.Driver", '"'),
    "sqlserver": ("jdbc:sqlserver://", "com.microsoft.sqlserver.jdbc.SQLServerDriver", "["),
    "mariadb": ("jdbc:mariadb://", "org.mariadb.jdbc.Driver", "`"),
    "mysql": ("jdbc:mysql://", "com.mysql.cj.jdbc.Driver", "`"),
}
ALIASES = {"mysql8": "mysql"}


def engine_name(db_engine: str | None) -> str | None:
    """Lower-cased engine with aliases resolved; None for engines without a dialect."""
    e = (db_engine or "").lower()
    e = ALIASES.get(e, e)
    return e if e in ENGINES else None


def engine_column(db_engine):
    e = F.lower(db_engine)
    return F.when(e == "mysql8", F.lit("mysql")).otherwise(e)


@dataclass
class JdbcTarget:
    """Connection settings of one target database."""

    engine: str
    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    num_partitions: int = 8

    def __post_init__(self) -> None:
        resolved = engine_name(self.engine)
        if resolved is None:
            raise ValueError(f"unsupported database engine: {self.engine!r}")
        self.engine = resolved

    def qualified(self, schema: str, table: str) -> str:
        q = ENGINES[self.engine][2]
        close = "]" if q == "[" else q

        def quote(x: str) -> str:
            return q + x.replace(close, close * 2) + close

        return f"{quote(schema)}.{quote(table)}" if schema else quote(table)

    def options(self) -> dict:
        opts = {"driver": ENGINES[self.engine][1], "batchsize": str(self.batch_size),
                "numPartitions": str(self.num_partitions)}
        opts.update(self.properties)
        return opts

    def write(
        self,
        rows: DataFrame,
        schema: str,
        table: str,
        columns: Sequence[str],
        mode: str,
        create: bool = False,
    ) -> None:
        """Write ``rows`` positionally into ``schema.table``.

        ``mode`` is 'append' or 'replace'.  With ``create`` the table is created
        with one VARCHAR(255) column per name.
        """
        named = rows.toDF(*columns)
        writer = named.write.format("jdbc").option("url", self.url).option("dbtable", self.qualified(schema, table))
        for k, v in self.options().items():
            writer = writer.option(k, v)
        if create:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(f"`{c}` VARCHAR(255)" for c in columns)
            )
        if mode == "replace":
            writer.option("truncate", "true").mode("overwrite").save()
        else:
            writer.mode("append").save()
