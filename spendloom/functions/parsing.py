"""Strict string parsers.

Spark's casts trim whitespace, round extra decimal places and accept partial dates. These parsers
validate the format first, so a value is either parsed exactly or becomes null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = "(?:[.][0-9]+)?"
_ZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


@dataclass(frozen=True)
class TextFormat:
    """A regex that a string must match, and the SQL type to cast it to."""

    pattern: str
    sql_type: str = "STRING"

    def read(self, text_expr: str) -> Column:
        """Parse a string expression into the SQL type; null if it is malformed or out of range."""
        validated = (
            rf"if({text_expr} RLIKE r'\A(?:{self.pattern})\z', {text_expr}, NULL)"
        )
        return F.expr(f"try_cast({validated} AS {self.sql_type})")


def decimal_format(precision: int, scale: int) -> TextFormat:
    """Return the format for a plain, dot-separated decimal that fits the type without rounding."""
    return TextFormat(
        f"-?[0-9]+(?:[.][0-9]{{1,{scale}}}0*)?", f"DECIMAL({precision}, {scale})"
    )


WHOLE_NUMBER = TextFormat("[0-9]{1,9}", "INT")
QUANTITY = decimal_format(18, 4)
RATE = decimal_format(18, 6)
DATE = TextFormat(_DATE_PATTERN, "DATE")
LOCAL_TIME = TextFormat(f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP_NTZ")
INSTANT = TextFormat(f"{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}", "TIMESTAMP_LTZ")
FRACTIONAL_INSTANT = TextFormat(
    f"{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}{_ZONE_PATTERN}",
    "TIMESTAMP_LTZ",
)
UTC_INSTANT = TextFormat(
    f"{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}Z", "TIMESTAMP_LTZ"
)
