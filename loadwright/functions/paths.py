"""Path expressions: normalisation, base names, extensions and server path maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def base_name_any_sep(path: Column) -> Column:
    """Text after the last '/' or '\\' (for paths as written by users)."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def folder_of(path: Column) -> Column:
    """Text before the last '/' (the directory part)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def extension(path: Column) -> Column:
    """Lower-cased text from the last '.' of the base name, NULL when there is none."""
    name = base_name(path)
    return F.when(
        F.instr(name, ".") > 0, F.lower(F.concat(F.lit("."), F.substring_index(name, ".", -1)))
    )


def normalise_path(file: Column, base_dir: Column) -> Column:
    """Resolve a task's file against its manifest folder.

    NULL or empty stays NULL; backslashes become '/'; one leading './' is dropped; a
    relative path is prefixed with ``base_dir`` (its trailing '/' removed) and '/'.
    Without a base folder a relative path stays relative.
    """
    slashed = F.replace(file, F.lit("\\"), F.lit("/"))
    no_dot = F.when(slashed.startswith("./"), F.substring(slashed, 3, 1 << 30)).otherwise(slashed)
    base = F.regexp_replace(base_dir, "/+$", "")
    absolute = F.when(
        no_dot.startswith("/") | base_dir.isNull(), no_dot
    ).otherwise(F.concat(base, F.lit("/"), no_dot))
    return F.when(file.isNull() | (file == ""), F.lit(None).cast("string")).otherwise(absolute)


def map_server_path(path: Column, host_prefix: Column, server_prefix: Column) -> Column:
    """Replace a leading host prefix (whole path segments only) by the server's prefix."""
    host = F.regexp_replace(host_prefix, "/+$", "")
    server = F.regexp_replace(server_prefix, "/+$", "")
    whole = path == host
    under = F.startswith(path, F.concat(host, F.lit("/")))
    mapped = F.concat(server, F.substring(path, F.length(host) + 1, 1 << 30))
    usable = host_prefix.isNotNull() & server_prefix.isNotNull() & (host != "")
    return F.when(usable & (whole | under), mapped).otherwise(path)
