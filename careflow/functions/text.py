"""Text normalisation used for identity matching and keyword search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown in place of a name whose id points at no row.
MISSING_NAME = "—"

# Unicode white space at either end (Java's UNICODE_CHARACTER_CLASS \s).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def norm(col: Column | str) -> Column:
    """Trimmed and lower-cased: the key under which emails and usernames compare."""
    return F.lower(strip_ws(col))


def blank_as_empty(col: Column | str) -> Column:
    """Null text shown as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip_ws(col), F.lit("")) == ""


def padded_code(prefix: str, id_col: Column | str, width: int = 3) -> Column:
    """A display code such as ``BN007``: prefix plus the id padded to at least ``width`` digits."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", c))


def split_keywords(col: Column | str) -> Column:
    """Comma-separated keywords, each trimmed and lower-cased; empty pieces are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(c, ","), lambda k: norm(k))
