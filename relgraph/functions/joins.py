"""Keep joins small: broadcast a side only after its size has been checked, and drop rows early that find no partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dictionary-like side may hold and still be shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bits in one row of a filter (what Spark's bitmaps hold), and the most in all: 32 MB.
_BITMAP, _MOST_BITS = 1 << 15, 1 << 28


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` when it holds at most ``max_rows`` rows.

    The count reads only the small side.  Beyond the bound the side is left
    to a shuffle join, which adaptive execution may still turn into a
    broadcast once it has measured the side.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def may_match(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``, and a few others: about one in 20.

    Wide rows that a join would drop are left out before they are shuffled.  Every task gets
    one bit set of hashed keys, 2 to 4 bytes a key.  With more than about 10 million keys it
    grows no further, and more of the other rows stay.
    """
    bits = max(_BITMAP, min(1 << (16 * keys.count()).bit_length(), _MOST_BITS))

    def places(column: Column) -> tuple[Column, Column]:
        cell = F.pmod(F.xxhash64(column), F.lit(bits))
        return F.floor(cell / _BITMAP), F.pmod(cell, F.lit(_BITMAP))

    bitmap, place = places(keys[key])
    marked = (keys.select(bitmap.alias("bitmap"), place.alias("place"))
              .groupBy("bitmap").agg(F.bitmap_construct_agg("place").alias("marks")))
    bitmap, place = places(df[key])
    byte = F.conv(F.hex(F.substr(marked["marks"], (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_marked = F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1
    return df.join(F.broadcast(marked), (bitmap == marked["bitmap"]) & is_marked, "left_semi")
