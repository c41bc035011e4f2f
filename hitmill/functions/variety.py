"""Lower-bound cardinality estimation using eight bytes of aggregation state."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import ColumnOrName

_BITS = 64


def variety(value: ColumnOrName) -> Column:
    """Aggregate a lower bound on the distinct count, capped at 64 and counting null as a value.

    Each value is hashed to one bit of a bitmap. Equal values set the same bit, so the distinct
    count is at least the number of set bits.
    """
    bit_index = F.pmod(F.xxhash64(value), F.lit(_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return F.coalesce(F.bit_count(F.bit_or(bit_mask)), F.lit(0))
