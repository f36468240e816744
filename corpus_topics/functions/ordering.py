"""Sort keys that are robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_nine_decimals(score: Column) -> Column:
    """Return a sort key with nine-decimal precision, so floating-point error cannot break ties."""
    return F.rint(score * 1e9)
