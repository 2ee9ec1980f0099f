"""Column functions for text cleaning and key extraction.

All functions return native Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point for which Python's str.isspace() is true, i.e. what
# str.strip() removes: ASCII controls TAB..CR and FS..US, SPACE, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The whitespace characters allowed around a JSON value (RFC 8259).
JSON_WHITESPACE = " \t\n\r"

# Marker that precedes the partial VIN in a decode request's SearchCriteria.
VIN_MARKER = "VIN:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``).

    ``btrim`` with a character set is a plain scan of both ends, far cheaper
    than an anchored regular expression on long lines.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))



def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def text_key(c: Column | str) -> Column:
    """Key rule of the text profile: drop every ``VIN:`` marker, then strip.

    The marker is optional and case-sensitive. Returns null when nothing is
    left, so callers can filter with ``isNotNull``.
    """
    return empty_to_null(strip_unicode(F.replace(_col(c), F.lit(VIN_MARKER), F.lit(""))))


def typed_key(c: Column | str) -> Column:
    """Key rule of the typed profile: the text between the first ``VIN:`` and
    the next one (or the end), stripped. Null when unmarked or empty."""
    c = _col(c)
    after = F.split_part(c, F.lit(VIN_MARKER), F.lit(2))
    return F.when(c.contains(VIN_MARKER), empty_to_null(strip_unicode(after)))


def digits_to_long(c: Column | str) -> Column:
    """Parse text made only of ASCII digits; anything else gives null.

    Signs, padding, decimals and ``""`` are rejected; ``"007"`` gives 7 and
    values beyond 64 bits give null.
    """
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("long"))


_DECIMAL_OR_EXPONENT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"(?i)\A[+-]?nan\z"
_POS_INF = r"(?i)\A\+?inf(inity)?\z"
_NEG_INF = r"(?i)\A-inf(inity)?\z"


def lenient_float(c: Column | str) -> Column:
    """Parse a decimal or exponent float after stripping whitespace.

    ``nan`` and ``inf``/``infinity`` (any case, optional sign) are accepted;
    thousands separators, currency signs, hex and ``""`` give null.
    """
    s = strip_unicode(c)
    return (
        F.when(s.rlike(_DECIMAL_OR_EXPONENT), s.try_cast("double"))
        .when(s.rlike(_NAN), F.lit(float("nan")))
        .when(s.rlike(_POS_INF), F.lit(float("inf")))
        .when(s.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def normalize_label(c: Column | str) -> Column:
    """Upper-case and keep only A-Z and 0-9, so labels that differ in case,
    spacing or punctuation compare equal. Empty results become null."""
    return empty_to_null(F.regexp_replace(F.upper(_col(c)), r"[^A-Z0-9]", ""))


def resolve_label_id(label: Column | str, mapped_id: Column | str) -> Column:
    """A label of only ASCII digits is its own ID; otherwise use the ID that
    the lookup assigned to the label's normalized form."""
    label = _col(label)
    return F.when(label.rlike(r"\A[0-9]+\z"), label.try_cast("long")).otherwise(_col(mapped_id))
