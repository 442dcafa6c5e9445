"""Text expressions: decoding raw line bytes, validity checks and blank tests.

Files arrive as raw bytes per line.  Decoding stays inside Spark's built-in
expressions: UTF-8 with invalid sequences replaced by U+FFFD
(``make_valid_utf8``), ISO-8859-1 (``decode``), and windows-1252 as ISO-8859-1
followed by a ``translate`` of the 32 code points where the two differ.
Expressions are SQL text taking column names, so each costs one JVM call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "utf8"
LATIN1 = "latin1"
CP1252 = "cp1252"

# The C1 range (bytes 0x80-0x9F) as ISO-8859-1 decodes it, and the characters
# windows-1252 assigns to the same bytes; its five unassigned bytes decode to
# U+FFFD.  Derived from the standard codec so the table is exact.
_C1_AS_LATIN1 = bytes(range(0x80, 0xA0)).decode("latin-1")
_C1_AS_CP1252 = "".join(bytes([b]).decode("cp1252", errors="replace") for b in range(0x80, 0xA0))
# Bytes that windows-1252 leaves unassigned.
_CP1252_UNASSIGNED = "".join(
    chr(b) for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", errors="replace") == "�"
)


def _sql_str(s: str) -> str:
    """A SQL string literal for arbitrary text (characters as unicode escapes where needed)."""
    return "'" + "".join(c if c.isalnum() and ord(c) < 128 else "\\u%04x" % ord(c) for c in s) + "'"


def encoding_kind(declared: Column) -> Column:
    """Map a declared encoding spelling to 'utf8', 'latin1', 'cp1252' or 'auto'.

    NULL and every UTF-8 spelling give 'utf8'; unknown names also read as UTF-8.
    """
    norm = F.lower(F.regexp_replace(declared, "[-_ ]", ""))
    return (
        F.when(declared.isNull(), F.lit(UTF8))
        .when(norm.isin("latin1", "iso88591", "l1"), F.lit(LATIN1))
        .when(norm.isin("cp1252", "windows1252"), F.lit(CP1252))
        .when(norm == "auto", F.lit("auto"))
        .otherwise(F.lit(UTF8))
    )


def strip_bom_sql(raw: str, line_no: str) -> str:
    """Drop a UTF-8 byte-order mark (EF BB BF) from the start of line 0."""
    return f"CASE WHEN {line_no} = 0 AND hex(substring({raw}, 1, 3)) = 'EFBBBF' THEN substring({raw}, 4) ELSE {raw} END"


def has_bom(raw: Column) -> Column:
    return F.hex(F.substring(raw, 1, 3)) == "EFBBBF"


def decode_sql(raw: str, kind: str) -> str:
    """Decode bytes by encoding kind; invalid UTF-8 sequences become U+FFFD."""
    latin = f"decode({raw}, 'ISO-8859-1')"
    return (
        f"CASE WHEN {kind} = '{LATIN1}' THEN {latin} "
        f"WHEN {kind} = '{CP1252}' THEN translate({latin}, {_sql_str(_C1_AS_LATIN1)}, {_sql_str(_C1_AS_CP1252)}) "
        f"ELSE make_valid_utf8(CAST({raw} AS STRING)) END"
    )


def valid_in_sql(raw: str, kind: str) -> str:
    """True when the bytes are valid in the encoding (ISO-8859-1 accepts all bytes)."""
    unassigned = _sql_str("[" + _CP1252_UNASSIGNED + "]")
    return (
        f"CASE WHEN {kind} = '{LATIN1}' THEN true "
        f"WHEN {kind} = '{CP1252}' THEN NOT decode({raw}, 'ISO-8859-1') RLIKE {unassigned} "
        f"ELSE is_valid_utf8(CAST({raw} AS STRING)) END"
    )


def decoded(raw: str = "raw", line_no: str = "line_no", kind: str = "enc") -> Column:
    """Line text: BOM of line 0 dropped, decoded by the encoding kind."""
    return F.expr(decode_sql(strip_bom_sql(raw, line_no), kind))


def is_valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def has_high_byte(raw: Column) -> Column:
    """True when some byte is 0x80 or above."""
    return F.decode(raw, "ISO-8859-1").rlike("[\u0080-ÿ]")


def is_blank(text: Column) -> Column:
    """A blank line is empty or a lone CR."""
    return (text == "") | (text == "\r")


def drop_final_cr_sql(text: str) -> str:
    return f"CASE WHEN endswith({text}, char(13)) THEN substring({text}, 1, length({text}) - 1) ELSE {text} END"


def drop_final_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
