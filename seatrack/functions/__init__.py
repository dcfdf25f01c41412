"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""

from seatrack.functions.cleaning import nan_to_null, token_to_null
from seatrack.functions.geometry import empty_line, line_wkt, plain_number, point
from seatrack.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    parse_day_first,
    require_day_first,
)

__all__ = [
    "empty_line",
    "epoch_seconds",
    "from_epoch_seconds",
    "line_wkt",
    "nan_to_null",
    "parse_day_first",
    "plain_number",
    "point",
    "require_day_first",
    "token_to_null",
]
