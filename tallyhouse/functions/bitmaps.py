"""32-bit activity bitmaps with the most recent day in the most significant bit.

Bitmaps are stored as longs. In an int the top bit would be the sign bit, and ``bit_count`` would
also count the bits added by sign extension to 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_WIDTH = 32
ALL_BITS = 2**BITMAP_WIDTH - 1


def leading_mask(days: int) -> int:
    """Return a mask of the ``days`` most significant bits, e.g. ``0xFE000000`` for 7 days."""
    if not 1 <= days <= BITMAP_WIDTH:
        raise ValueError(f"a mask covers 1 to {BITMAP_WIDTH} days, not {days}")
    return ALL_BITS ^ (ALL_BITS >> days)


def single_bit(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set, where 0 is the least significant."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def date_bitmap(dates: Column, as_of: Column, days: int = BITMAP_WIDTH) -> Column:
    """Encode dates in the ``days``-day window ending on ``as_of`` as a bitmap, ignoring others."""

    def set_date_bit(bitmap: Column, day: Column) -> Column:
        days_ago = F.datediff(as_of, day)
        updated = bitmap.bitwiseOR(single_bit(BITMAP_WIDTH - 1 - days_ago))
        return F.when(days_ago.between(0, BITMAP_WIDTH - 1), updated).otherwise(bitmap)

    return F.aggregate(dates, F.lit(0).cast("long"), set_date_bit).bitwiseAND(
        leading_mask(days)
    )


def count_active_days(bitmap: Column, days: int) -> Column:
    """Count the active days among the most recent ``days`` days."""
    return F.bit_count(bitmap.bitwiseAND(leading_mask(days)))


def bit_string(bitmap: Column) -> Column:
    """Format the low 32 bits as a zero-padded binary string."""
    return F.lpad(F.bin(bitmap.bitwiseAND(ALL_BITS)), BITMAP_WIDTH, "0")
