"""Column functions: time parts and type conformance, all built-in Spark expressions."""

from playmart.functions.conform import bounded_text, strict_int
from playmart.functions.timeparts import (
    epoch_ms_to_timestamp,
    iso_week,
    time_parts,
    weekday_text,
)

__all__ = [
    "bounded_text",
    "epoch_ms_to_timestamp",
    "iso_week",
    "strict_int",
    "time_parts",
    "weekday_text",
]
