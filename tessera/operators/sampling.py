"""Seeded, exact-size random splits that do not depend on partitioning.

Each row gets a 64-bit hash of ``(seed, id)``; the rows with the smallest
hashes (ties broken by id) form the test set.  To find the cut without a global
sort, rows are counted per hash bucket (the top 20 bits of the hash, so the
bucket table is small), the bucket holding the cut is located from running
counts, and only the rows of that one bucket are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 44  # 64-bit hash >> 44 leaves 2**20 ordered buckets


def draw_hash(seed: int, *cols: str) -> Column:
    """Deterministic 64-bit draw for a row, from the seed and its key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def largest_remainder_quota(counts: DataFrame, stratum: str, share: float) -> DataFrame:
    """Per-stratum test sizes whose total is ceil(share * N).

    Each stratum with n rows gets floor(share * n) or one more; the extra units
    go to the largest remainders (ties by stratum value), so each quota is
    within one of share * n.
    """
    scaled = F.col("_n") * F.lit(share)
    base = counts.withColumn("_base", F.floor(scaled + F.lit(1e-9)).cast("long")).withColumn(
        "_rem", scaled - F.col("_base")
    )
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    given = F.sum("_base").over(Window.partitionBy(F.lit(1)))
    extra = F.ceil(total * F.lit(share) - F.lit(1e-9)).cast("long") - given
    order = Window.orderBy(F.col("_rem").desc(), F.col(stratum).asc_nulls_first())
    return base.withColumn("_extra", extra).withColumn(
        "_quota",
        F.col("_base") + F.when(F.row_number().over(order) <= F.col("_extra"), 1).otherwise(0),
    ).select(stratum, "_quota")


def exact_split(
    df: DataFrame,
    id_cols: Sequence[str],
    share: float,
    seed: int,
    stratum: str | None = None,
    name: str = "split",
) -> DataFrame:
    """Add ``name`` = 'test' for an exact, seeded share of rows and 'train' otherwise.

    Without ``stratum`` the test set holds ceil(share * n) rows.  With it, each
    stratum gets a largest-remainder quota (total ceil(share * n)).
    """
    strat = stratum or "_all"
    rows = df if stratum else df.withColumn("_all", F.lit(0))
    rows = rows.withColumn("_h", draw_hash(seed, *id_cols)).withColumn(
        "_b", F.shiftright(F.col("_h"), _BUCKET_SHIFT)
    )
    counts = rows.groupBy(strat).agg(F.count(F.lit(1)).alias("_n"))
    if stratum:
        quota = largest_remainder_quota(counts, strat, share)
    else:
        quota = counts.select(
            strat, F.ceil(F.col("_n") * F.lit(share) - F.lit(1e-9)).cast("long").alias("_quota")
        )
    buckets = rows.groupBy(strat, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy(strat).orderBy("_b")
    # One row per stratum: the first bucket that does not fit the quota whole, if any.
    cuts = (
        buckets.join(quota, strat)
        .withColumn("_before", F.sum("_bn").over(running) - F.col("_bn"))
        .withColumn("_over", F.when(F.col("_before") + F.col("_bn") > F.col("_quota"), F.col("_b")))
        .groupBy(strat)
        .agg(F.min("_over").alias("_cut"), (F.first("_quota") - F.min_by("_before", "_over")).alias("_left"))
    )
    tagged = rows.join(F.broadcast(cuts), strat)
    in_cut = F.coalesce(F.col("_b") == F.col("_cut"), F.lit(False))
    below = F.col("_cut").isNull() | (F.col("_b") < F.col("_cut"))
    decided = tagged.where(~in_cut).withColumn(name, F.when(below, F.lit("test")).otherwise(F.lit("train")))
    cut = tagged.where(in_cut)
    rank = F.row_number().over(
        Window.partitionBy(strat, "_b").orderBy("_h", *[F.col(c) for c in id_cols])
    )
    cut = cut.withColumn(
        name,
        F.when(rank <= F.col("_left"), F.lit("test")).otherwise(F.lit("train")),
    )
    out = decided.unionByName(cut)
    drop = ["_h", "_b", "_cut", "_left"] + ([] if stratum else ["_all"])
    return out.drop(*drop)
