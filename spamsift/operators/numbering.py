"""Gap-free serial numbers over a total order, without a single-task sort.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition sends every row to one
task. Here rows are range-partitioned on the order instead: each range
partition is sorted locally and its rows get their local position from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33 bits). The partition sizes form a table with one row per range
partition - bounded by the partition count, not by the data - whose running
sum gives each partition's offset. That small table is broadcast back.

The ranged frame is checkpointed to the session's shared checkpoint folder
before the offsets are counted, so a lost executor cannot make the counts and
the local positions disagree. The result depends only on the order, which
must be total (end it with a unique key), never on the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.session import checkpoint_root

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def with_serial_number(df: DataFrame, order: list[Column], name: str = "serial",
                       start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ascending, nulls first).

    ``order`` must be a total order over the rows.
    """
    n = num_partitions or _default_partitions(df)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_rid", _POSITION_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    serial = F.lit(start) + F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    return numbered.withColumn(name, serial.cast("bigint")).drop("_rid", "_part", "_offset")
