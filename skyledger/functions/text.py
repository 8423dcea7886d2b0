"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed at both ends: space, tab, newline, carriage return, form feed, vertical tab.
EDGE_WHITESPACE = " \t\n\r\f\x0b"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Raw export text uses the empty string for missing; make it NULL."""
    return F.nullif(col_(c), F.lit(""))


def first_filled(*cols: Column | str) -> Column:
    """The first value that is neither NULL nor empty text."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def strip_whitespace(c: Column | str) -> Column:
    """Trim spaces, tabs and line breaks at both ends (``trim`` only removes spaces)."""
    return F.btrim(col_(c), F.lit(EDGE_WHITESPACE))


def slug(c: Column | str) -> Column:
    """Lowercase; each character outside a-z, 0-9, _ and - becomes -; outer dashes go.

    Inner runs of dashes are kept.  Non-ASCII letters count as outside.
    """
    replaced = F.regexp_replace(F.lower(col_(c)), "[^a-z0-9_-]", "-")
    return F.regexp_replace(replaced, "^-+|-+$", "")


def drop_trailing_line_breaks(c: Column | str) -> Column:
    """Remove trailing newline and carriage-return characters, keeping inner ones."""
    return F.regexp_replace(col_(c), "[\r\n]+$", "")
