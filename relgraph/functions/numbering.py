"""Global row numbers and dense ranks without funnelling rows into one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row to a single task.  Instead rows are range partitioned on the sort key
and sorted within each partition; each row's position is its partition's offset
(the number of rows in earlier partitions) plus its index in the partition.
The range-partitioned rows are checkpointed first, because range bounds are
sampled and could move if the rows were recomputed between the two passes.
Only one row per partition (its row count) is combined in a single place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.session import cut_lineage, shuffle_partitions

_ID = "_relgraph_row_id"
_PART = "_relgraph_part"


def _sort_columns(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


# Tables with at most this many rows are numbered by one ordered window: the
# count that proves the bound is cheaper than the range-partitioned pass.
SINGLE_TASK_ROWS = 100_000


def number_rows(df: DataFrame, order, name: str = "position", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's place in the total order ``order``, from ``start``.

    ``order`` must be a total order (end it with a unique key) for the numbers
    to be reproducible.  A table proven to hold at most
    :data:`SINGLE_TASK_ROWS` rows is numbered in one task; larger tables (or
    an explicit ``partitions``) take the range-partitioned path.
    """
    cols = _sort_columns(order)
    if partitions is None and df.limit(SINGLE_TASK_ROWS + 1).count() <= SINGLE_TASK_ROWS:
        position = F.row_number().over(Window.orderBy(*cols)) + F.lit(start - 1)
        return df.withColumn(name, position.cast("long"))
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = cut_lineage(df.repartitionByRange(n, *cols)
                         .sortWithinPartitions(*cols)
                         .withColumn(_ID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ID), 33)
    counts = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_rows"))
    # At most one row per partition: a bounded table, safe to order in one place and broadcast.
    offsets = counts.select(
        _PART,
        (F.coalesce(F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("_offset"))
    index = F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    return (ranged.withColumn(_PART, part)
            .join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col("_offset") + index + F.lit(start)).cast("long"))
            .drop(_ID, _PART, "_offset"))


def dense_number(df: DataFrame, key: str, name: str, start: int = 0) -> DataFrame:
    """Replace distinct values of ``key`` by dense numbers from ``start`` in key order."""
    distinct_keys = number_rows(df.select(key).distinct(), [key], name=name, start=start)
    return df.join(distinct_keys, key)
