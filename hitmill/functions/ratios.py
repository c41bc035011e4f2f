"""Column expressions for percentages of counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import ColumnOrName, as_column


def percent(
    count: ColumnOrName, total: ColumnOrName, significant_digits: int = 6
) -> Column:
    """Return `count` as a percentage of `total`, rounded half up, or null if `total` is 0."""
    pct = F.try_divide(as_column(count) * 100, total)
    return F.when(
        pct.isNotNull(),
        F.format_string(f"%.{significant_digits - 1}e", pct).cast("double"),
    )


def exceeds_percent(
    count: ColumnOrName, total: ColumnOrName, threshold_pct: float
) -> Column:
    """Check whether `count` exceeds `threshold_pct` percent of `total`, using exact decimals."""
    return as_column(count) * 100 > as_column(total) * F.lit(
        Decimal(str(threshold_pct))
    )
