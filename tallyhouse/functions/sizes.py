"""Human-readable formatting of byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, shiftright, when

from tallyhouse.functions.columns import column

# Units in powers of 1024, and the threshold for switching to the next unit.
UNITS = ("bytes", "kB", "MB", "GB", "TB")
UNIT_THRESHOLD = 10240


def pretty_size(byte_count: Column | str) -> Column:
    """Format a byte count in the smallest unit whose rounded value is below 10240: ``10239 bytes``, ``10 kB``, ``35 GB``."""
    value = column(byte_count).cast("bigint")
    size = F.abs(value)
    candidates = []
    for power, unit in enumerate(UNITS):
        # Shifting to half units and adding one rounds halves away from zero without overflow.
        amount = shiftright(shiftright(size, 10 * power - 1) + 1, 1) if power else size
        formatted = concat(amount.cast("string"), lit(f" {unit}"))
        candidates.append(
            formatted if unit == UNITS[-1] else when(amount < UNIT_THRESHOLD, formatted)
        )
    return concat(when(value < 0, "-").otherwise(""), coalesce(*candidates))
