"""Comma-separated exports with headers (the profile and its column detail)."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Writer options: quote only when needed with '""' for a quote, keep spaces,
# NULL as an empty field, booleans as true/false, timestamps as ISO text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of comma-separated files, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.options(**{k: v for k, v in CSV_WRITE_OPTIONS.items() if k != "emptyValue"})
    reader = reader.option("multiLine", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)
