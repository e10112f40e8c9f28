"""Column expressions over names and lines, evaluated inside the JVM.

``WHITE_SPACE`` is the Unicode White_Space property as Java regular
expressions know it; U+FEFF (byte-order mark) is not white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"

# Decimal number, plain or in exponent form, with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_plain_count(c) -> Column:
    """True for a whole number from 0 up, written in ASCII digits only."""
    return col_of(c).rlike(r"^[0-9]+\z")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the text is empty or holds only Unicode White_Space."""
    return col_of(c).rlike(f"^{WHITE_SPACE}*$")


def has_edge_space(c) -> Column:
    return col_of(c).rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$")


def strip_space_and_bom(c) -> Column:
    """Remove leading and trailing White_Space and U+FEFF."""
    return F.regexp_replace(col_of(c), f"^[{WHITE_SPACE}\\x{{FEFF}}]+|[{WHITE_SPACE}\\x{{FEFF}}]+$", "")


def author_of(file_name) -> Column:
    """The pen name: the part of a file name before its first '_', or all of it."""
    return F.substring_index(col_of(file_name), "_", 1)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def format_weight(c) -> Column:
    """A double as text that reads back as the same double."""
    return col_of(c).cast("string")


def adjacency_text(id_col, neighbors_col) -> Column:
    """``id TAB dst:weight dst:weight ...`` from an array of (dst, weight)."""
    entries = F.transform(col_of(neighbors_col),
                          lambda e: F.concat(e["dst"], F.lit(":"), format_weight(e["weight"])))
    return F.concat(col_of(id_col), F.lit("\t"), F.array_join(entries, " "))
