"""Missing-value handling: the feed writes "missing" as one of many tokens, or as NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatrack.schema import MISSING_TOKENS


def token_to_null(c: Column) -> Column:
    """NULL when the text is exactly one of the missing-value tokens; any other text unchanged.

    The comparison is exact: case, surrounding blanks and accents count, so ``Unknown`` or
    ``' N/A'`` are kept as they are.
    """
    return F.when(~c.isin(MISSING_TOKENS), c)


def nan_to_null(c: Column) -> Column:
    """NULL in place of NaN; every other double, including sentinels like 91 or 511, unchanged."""
    return F.when(~F.isnan(c), c)
