"""Scalar column helpers built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one of only white space (space, tab, CR, LF, ...)."""
    return _col(c).rlike(r"^\s*$")


def unicode_blank(c: Column | str) -> Column:
    """True for an empty string or one made only of Unicode white space."""
    return _col(c).rlike(r"(?U)^\s*$")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds (UTC) as a timestamp."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone.

    NULL for a time so far off that its day has no date.
    """
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86_400_000)).try_cast("int"))


def magnitude(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Euclidean length of the three acceleration axes."""
    x, y, z = _col(x), _col(y), _col(z)
    return F.sqrt(x * x + y * y + z * z)
