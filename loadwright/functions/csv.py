"""Delimited-text expressions for the three load dialects.

The expressions are written as Spark SQL text (``F.expr``): each is built in
the JVM in one call, and all of it runs in whole-stage code generation.  Regular
expressions are SQL raw literals (``r'...'``).  Patterns that depend on the
delimiter are computed once per read spec by ``with_patterns`` and carried as
columns; Spark's regular-expression functions keep the last compiled pattern,
and rows of one file arrive together, so each is compiled about once per file
and partition.

Dialects:

* ``quoted``: a field opening with '"' runs to its closing quote ('""' is one
  quote) and may hold delimiters and line feeds; text after the closing quote
  up to the next delimiter is kept.  An unquoted empty field is NULL, '""' is
  the empty string.
* ``raw``: split on every delimiter; quotes and backslashes are data.
* ``escaped``: a backslash protects the next character; '\\n', '\\t' and
  '\\0' are control characters; a field that is exactly '\\N' is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = "quoted"
RAW = "raw"
ESCAPED = "escaped"

# Names of the per-delimiter pattern columns added by ``with_patterns``.
P_TOKEN = "_p_token"
P_UNCLOSED = "_p_unclosed"
P_REST = "_p_rest"
P_SPLIT = "_p_split"
P_ESCAPED = "_p_escaped"
PATTERN_COLUMNS = [P_TOKEN, P_UNCLOSED, P_REST, P_SPLIT, P_ESCAPED]


def _delim_re(d: str) -> str:
    """SQL for the delimiter as a literal regular expression."""
    return f"concat(r'\\Q', {d}, r'\\E')"


def _class_char(d: str) -> str:
    # Inside a character class letters and digits stand for themselves; any other
    # character is made literal with a backslash.
    return f"CASE WHEN {d} RLIKE r'^[A-Za-z0-9]$' THEN {d} ELSE concat(r'\\', {d}) END"


def _not_delim(d: str) -> str:
    """SQL for a pattern matching one character that is not the delimiter."""
    return (
        f"CASE WHEN length({d}) = 1 THEN concat('[^', {_class_char(d)}, ']') "
        f"ELSE concat('(?:(?!', {_delim_re(d)}, ').)') END"
    )


def _not_delim_nor_backslash(d: str) -> str:
    return (
        f"CASE WHEN length({d}) = 1 THEN concat(r'[^\\\\', {_class_char(d)}, ']') "
        f"ELSE concat('(?:(?!', {_delim_re(d)}, r')[^\\\\])') END"
    )


def with_patterns(df: DataFrame, delimiter: str = "delimiter") -> DataFrame:
    """Add the dialect patterns for each row's delimiter as string columns.

    Apply this to a small frame (read specs, task lists) and join it to the
    lines: the record expressions then reference the patterns instead of
    rebuilding them for every line.
    """
    d = f"`{delimiter}`"
    nd = _not_delim(d)
    return df.withColumns(
        {
            P_TOKEN: F.expr(
                f"""concat('(?s)', {_delim_re(d)}, r'("(?:[^"]++|"")*+(?:"', {nd}, '*+)?|', {nd}, '*+)')"""
            ),
            P_UNCLOSED: F.expr(f"""concat('(?s)^', {_delim_re(d)}, r'"(?:[^"]++|"")*+\\z')"""),
            P_REST: F.expr(f"""concat(r'(?s)^(?:[^"]++|"")*+"', {nd}, r'*+(.*)\\z')"""),
            P_SPLIT: F.expr(_delim_re(d)),
            P_ESCAPED: F.expr(
                f"concat('(?s)', {_delim_re(d)}, '((?:', {_not_delim_nor_backslash(d)}, r'|\\\\.)*+)')"
            ),
        }
    )


def quoted_tokens_sql(text: str, d: str) -> str:
    return f"regexp_extract_all(concat({d}, {text}), {P_TOKEN}, 1)"


# A quoted token: opening quote, content ('""' for a quote), optional closing
# quote and the text after it.
_QUOTED_VALUE = r'''r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?$' '''.strip()


def quoted_values_sql(tokens: str) -> str:
    return (
        f"transform({tokens}, t -> CASE WHEN t = '' THEN CAST(NULL AS STRING) "
        f"WHEN startswith(t, '\"') THEN concat(replace(regexp_extract(t, {_QUOTED_VALUE}, 1), '\"\"', '\"'), "
        f"regexp_extract(t, {_QUOTED_VALUE}, 2)) ELSE t END)"
    )


def quoted_fields(text: str, d: str = "delimiter") -> Column:
    """Quoted-dialect values of a record (needs ``with_patterns``)."""
    return F.expr(quoted_values_sql(quoted_tokens_sql(text, d)))


def _ends_inside_sql(with_delim: str) -> str:
    return (
        f"coalesce(element_at(regexp_extract_all({with_delim}, {P_TOKEN}, 0), -1) RLIKE {P_UNCLOSED}, false)"
    )


def quote_transition(text: str = "text", d: str = "delimiter") -> tuple[Column, Column]:
    """Quote state at the end of a line, for a line starting outside and inside quotes.

    Returns two boolean columns ``(out_if_outside, out_if_inside)``: true means the
    line ends inside a quoted field, so the record continues on the next line.
    A line without any '"' keeps the state it started with.  Needs ``with_patterns``.
    """
    no_quote = f"instr({text}, '\"') = 0"
    rest = f"regexp_extract({text}, {P_REST}, 1)"
    outside = F.expr(f"CASE WHEN {no_quote} THEN false ELSE {_ends_inside_sql(f'concat({d}, {text})')} END")
    inside = F.expr(
        f"""CASE WHEN {no_quote} THEN true
             WHEN {text} RLIKE r'(?s)^(?:[^"]++|"")*+\\z' THEN true
             WHEN {rest} = '' THEN false
             ELSE {_ends_inside_sql(rest)} END"""
    )
    return outside, inside


def header_names_sql(line: str, d: str) -> str:
    """Header names: quote-aware split, then surrounding spaces and quotes removed."""
    return (
        f"transform({quoted_tokens_sql(line, d)}, t -> CASE "
        f"WHEN length(btrim(t)) >= 2 AND startswith(btrim(t), '\"') AND endswith(btrim(t), '\"') "
        f"THEN replace(substring(btrim(t), 2, length(btrim(t)) - 2), '\"\"', '\"') ELSE btrim(t) END)"
    )


def raw_fields(text: str, header_count: str) -> tuple[Column, Column]:
    """Raw dialect: ``(fields, n_fields)``; surplus pieces join the last field."""
    limit = f"CASE WHEN {header_count} > 0 THEN {header_count} ELSE -1 END"
    fields = F.expr(f"transform(split({text}, {P_SPLIT}, {limit}), x -> nullif(x, ''))")
    return fields, F.expr(f"size(split({text}, {P_SPLIT}, -1))")


_UNESCAPE = (
    "array_join(transform(regexp_extract_all({f}, r'(?s)\\\\.|[^\\\\]+', 0), p -> CASE "
    "WHEN NOT startswith(p, r'\\') THEN p WHEN p = r'\\n' THEN char(10) WHEN p = r'\\t' THEN char(9) "
    "WHEN p = r'\\0' THEN char(0) ELSE substring(p, 2, 1) END), '')"
)
LONE_BACKSLASH = r"""r'(?s)(?<!\\)(?:\\\\)*\\\z'"""


def escaped_fields(text: str, d: str = "delimiter") -> tuple[Column, Column]:
    """Escaped dialect: ``(fields, n_fields)``; both NULL for a line ending in a lone backslash."""
    toks = f"regexp_extract_all(concat({d}, {text}), {P_ESCAPED}, 1)"
    values = (
        f"transform({toks}, t -> CASE WHEN t = r'\\N' THEN CAST(NULL AS STRING) "
        f"WHEN instr(t, r'\\') > 0 THEN {_UNESCAPE.format(f='t')} ELSE t END)"
    )
    bad = f"{text} RLIKE {LONE_BACKSLASH}"
    return (
        F.expr(f"CASE WHEN {bad} THEN CAST(NULL AS ARRAY<STRING>) ELSE {values} END"),
        F.expr(f"CASE WHEN {bad} THEN CAST(NULL AS INT) ELSE size({toks}) END"),
    )
