"""Strict conversions to warehouse column types.

A value that does not fit fails the query with a message naming the column,
whatever the session's ANSI setting, instead of turning silently into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_or_null(text: Column | str) -> Column:
    """Text that is a decimal int in range as INT, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    # A cast alone would also take padded text.
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def strict_int(text: Column | str, column: str) -> Column:
    """Text to INT: '' and NULL give NULL; other text must be a decimal int in range."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = int_or_null(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("int"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"column {column}: not an int: "), text)).cast("int"),
        )
        .otherwise(parsed)
    )


def bounded_text(value: Column | str, column: str, max_length: int) -> Column:
    """Text no longer than ``max_length`` characters, else the query fails."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(
        F.length(value) > max_length,
        F.raise_error(
            F.concat(F.lit(f"column {column}: longer than {max_length} characters: "), value)
        ).cast("string"),
    ).otherwise(value)
