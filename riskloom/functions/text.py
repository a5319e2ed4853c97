"""Text normalisation as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus
# the ASCII separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS + "+"

# Line breaks recognised by Python's str.splitlines().
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

# A copyright line: optional dashes, stars, bullets or spaces, then
# "copyright" in any case.
COPYRIGHT_LINE = r"(?iU)^[-\s\x1c-\x1f*•]*copyright"

# A list marker opens a line and white space follows it. Numbers, arabic or
# roman up to the thirties, end in a full stop, parenthesis or colon; letters
# and roman numbers may stand in parentheses instead.
ROMAN = "(?:[ivx]+|[IVX]+)"
ENDED_NUMBER = rf"(?:\d+|{ROMAN})[:.)]"
ENCLOSED = rf"\((?:[a-zA-Z]|{ROMAN})\)"
LIST_MARKER = rf"(?mdU)^{WS}*(?:{ENDED_NUMBER}|{ENCLOSED}){WS}+"


def collapse_ws(col: Column) -> Column:
    """Runs of whitespace to one space, trimmed at both ends."""
    return F.trim(F.regexp_replace(col, WS_RUN, " "))


def fold_python_name(col: Column) -> Column:
    """Python package name folding: lower case, runs of - _ . to one '-'."""
    return F.lower(F.regexp_replace(col, r"[-_.]+", "-"))


def drop_copyright_lines(col: Column) -> Column:
    lines = F.split(col, LINE_BREAK)
    kept = F.filter(lines, lambda line: ~line.rlike(COPYRIGHT_LINE))
    return F.array_join(kept, "\n")


def comparison_text(col: Column) -> Column:
    """License comparison text: no copyright lines, uniform list markers,
    whitespace collapsed, lower case, trimmed."""
    text = drop_copyright_lines(col)
    text = F.regexp_replace(text, LIST_MARKER, " * ")
    return F.trim(F.lower(F.regexp_replace(text, WS_RUN, " ")))


def fingerprint(col: Column) -> Column:
    """Whitespace-insensitive MD5 of a text: case and copyright lines stay."""
    return F.md5(collapse_ws(col).cast("binary"))


def nonempty(col: Column) -> Column:
    """The value, or null when it is null or the empty string."""
    return F.when(col != F.lit(""), col)


def sorted_join(arr: Column, sep: str = ",") -> Column:
    """Distinct elements sorted ascending and joined; '' for none."""
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(arr)), sep), F.lit(""))
