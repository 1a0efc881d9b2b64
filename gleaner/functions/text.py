"""Column helpers for text: Unicode strip, nullable regex capture, clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
STRIP_RE = r"(?U)^" + _WS + r"+|" + _WS + r"+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), STRIP_RE, "")


def capture(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Leftmost match of ``pattern``, group ``group``; NULL when nothing matches.

    ``regexp_extract`` returns '' both for "no match" and for an empty group,
    so the match is tested separately to keep empty captures apart from misses.
    """
    c = col_(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def nonempty(c: Column | str) -> Column:
    """NULL for NULL or ''."""
    return F.nullif(col_(c), F.lit(""))


def clip(c: Column | str, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(col_(c), 1, n)


def remove_spaces(c: Column | str) -> Column:
    """Remove ordinary spaces only (other white space stays)."""
    return F.replace(col_(c), F.lit(" "), F.lit(""))


def search_words(c: Column | str) -> Column:
    """Search words in lower case, ends stripped, inner white space made one space."""
    return F.lower(F.regexp_replace(F.regexp_replace(col_(c), r"(?U)\s+", " "), r"^ | $", ""))


def ascii_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    return col_(c).rlike(r"^[0-9]+$")


def archive_name(id_col: Column | str, prefix: str = "cafe_", suffix: str = ".html") -> Column:
    """File name of an archived page: the id zero-padded to at least 4 digits."""
    return F.format_string(prefix.replace("%", "%%") + "%04d" + suffix.replace("%", "%%"),
                           col_(id_col))
