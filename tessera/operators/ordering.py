"""Dense row numbers without funnelling a whole table (or a whole key) through one task.

``row_number()`` over a window without a partition key, or over a key that
holds a large share of the rows, runs in a single task.  Instead the rows are
range-partitioned on the ordering columns (Spark samples the keys, so a hot
key is spread over many partitions), sorted within each partition, and
numbered locally; the per-partition counts (one row per partition, a proven
small bound) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import handy, stored


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def dense_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_id",
    partitions: int | None = None,
    repeated: bool = False,
) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in ``order_by`` order over the whole DataFrame.

    ``order_by`` must identify rows uniquely for the numbering to be deterministic;
    with ``repeated``, rows can have copies, which count once.
    The partition-tagged rows are stored so that the counts and the
    numbering see the same partitioning even if tasks are recomputed.
    """
    n = partitions or _default_partitions(df)
    keys = [F.col(c) for c in order_by]
    dealt = df.repartitionByRange(n, *keys)
    tagged = (
        # Copies have the same keys, so they are in one partition already.
        (dealt.distinct() if repeated else dealt)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = stored(tagged, "numbered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    # Stored, as the rows are counted once and numbered whenever they are read.
    offsets = stored(offsets, "offsets")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )


def dense_index_within(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    name: str = "idx",
    partitions: int | None = None,
    repeated: bool = False,
) -> DataFrame:
    """Add ``name`` = 0, 1, ... within each ``by`` group, in ``order_by`` order.

    One global numbering over ``by + order_by`` followed by subtracting each
    group's first number, so a group with a third of the rows still spreads
    over many tasks.  The first numbers are stored: where the groups are few, they
    are sent to all tasks and no row is moved.
    """
    numbered = dense_row_number(df, [*by, *order_by], name="_g", partitions=partitions, repeated=repeated)
    firsts = stored(numbered.groupBy(*by).agg(F.min("_g").alias("_first")), "first-numbers")
    return (
        numbered.join(handy(firsts), list(by))
        .withColumn(name, F.col("_g") - F.col("_first"))
        .drop("_g", "_first")
    )
