"""Column expressions shared by the jobs; all run inside the JVM."""

from consentlake.functions.columns import (
    ascii_lower,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    is_blank,
    magnitude,
    unicode_blank,
)
from consentlake.functions.json_values import (
    json_kind,
    parse_objects,
)

__all__ = [
    "ascii_lower",
    "epoch_ms_to_date",
    "epoch_ms_to_timestamp",
    "is_blank",
    "json_kind",
    "magnitude",
    "parse_objects",
    "unicode_blank",
]
