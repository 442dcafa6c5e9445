"""loadwright: a Spark-native manifest-driven bulk loader and load auditor.

A manifest lists delimited files and the tables they load into.  loadwright
resolves the manifest, validates paths, headers and records, creates missing
tables from file headers, appends to or replaces the target tables, profiles
every file and keeps an audit trail of JSON events that can itself be queried.

All work runs as Spark DataFrame jobs: files arrive as a table of raw lines
(``landing_lines``), are decoded and parsed by built-in expressions, and are
checked, counted and loaded with joins, aggregations and windows.
"""

__version__ = "0.1.0"
