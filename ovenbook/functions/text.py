"""Text expressions: white-space trimming, case-insensitive keys and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Spark's trim only removes the space character).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def ws_trim(col: Column | str) -> Column:
    """Trim white space of any kind (spaces, tabs, line breaks, no-break spaces) at both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the text is null or empty after trimming white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (ws_trim(c) == "")


def label_key(col: Column | str) -> Column:
    """Key under which category and role labels compare: case ignored, trailing spaces ignored.

    Leading spaces stay significant, as in a PAD SPACE collation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def name_key(col: Column | str, collapse_inner: bool = False) -> Column:
    """Key under which product and user names compare: trimmed, lower case, accents kept."""
    c = ws_trim(F.col(col) if isinstance(col, str) else col)
    if collapse_inner:
        c = F.regexp_replace(c, _INNER_SPACE, " ")
    return F.lower(c)


def like_literal(text: str) -> str:
    """Text for use inside a LIKE pattern: '%' and '_' stay wildcards, backslashes are escaped."""
    return text.replace("\\", "\\\\")


def starts_with_ci(col: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix match in which '%' and '_' in the prefix act as wildcards."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(like_literal(prefix) + "%")


def contains_ci(col: Column | str, text: str) -> Column:
    """Case-insensitive substring match in which '%' and '_' in the text act as wildcards."""
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike("%" + like_literal(text) + "%")
