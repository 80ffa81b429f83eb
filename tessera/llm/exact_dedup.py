"""Exact duplicate removal against an index of digests seen before.

The index is a minimal perfect hash, split by digest into buckets of a few
dozen entries.  A bucket holds one small seed per group of digests and exactly
one slot per digest; the slot stores the whole digest, the document that stays
and the number of rows.  A look-up computes the slot from the seed and compares
the stored digest, so an unknown text is never taken for a known one.  Texts
outside the index are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed, read_table

#: Mean number of digests in a bucket, and in a group that shares a seed.
BUCKET, GROUP = 48, 4
_PRIME = (1 << 31) - 1
_MAX_SEED = 1 << 20


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the UTF-8 text in lowercase hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"), 256)


def repeated_digests(rows: DataFrame) -> DataFrame:
    """Digests that occur more than once in ``rows`` (doc_id, digest): (digest, keep_id, group_size).

    The largest doc_id of a digest stays.
    """
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1")


def _number(digest: Column, part: int) -> Column:
    """A part of the digest as a whole number of 28 bits."""
    return F.conv(F.substring(digest, 1 + 7 * part, 7), 16, 10).cast("long")


def _fill(digests: list[str]) -> tuple[list[int], list[int]]:
    """Seeds of the groups, and for each slot the position of its digest in ``digests``."""
    x, y, g = (np.array([int(d[i : i + 7], 16) for d in digests], np.int64) for i in (7, 14, 21))
    size = len(digests)
    group = g % (size // GROUP + 1)
    seeds, slots = [0] * (size // GROUP + 1), np.full(size, -1)
    for which in sorted(range(len(seeds)), key=lambda i: -int((group == i).sum())):
        own = np.flatnonzero(group == which)
        for seed in range(1, _MAX_SEED):
            at = (x[own] * seed + y[own]) % _PRIME % size
            if (slots[at] < 0).all() and len(np.unique(at)) == len(own):
                seeds[which], slots[at] = seed, own
                break
        else:
            raise ValueError("no seed separates these digests")
    return seeds, slots.tolist()


def build_index(known: DataFrame) -> DataFrame:
    """The index over distinct digests ``known`` (digest, keep_id, group_size); one row per bucket."""
    known = checkpointed(known)
    buckets = max(1, known.count() // BUCKET)

    @F.pandas_udf("seeds array<int>, slots array<int>")
    def fill(digests: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_fill(list(d)) for d in digests], columns=["seeds", "slots"])

    entries = F.collect_list(F.struct("digest", "keep_id", "group_size"))
    grouped = known.groupBy(F.pmod(_number(F.col("digest"), 0), F.lit(buckets)).alias("bucket"))
    return (
        grouped.agg(entries.alias("entries"))
        .withColumn("filled", fill("entries.digest"))
        .select(
            "bucket",
            F.lit(buckets).alias("buckets"),
            F.col("filled.seeds").alias("seeds"),
            F.transform("filled.slots", lambda i: F.element_at("entries", i + 1)).alias("slots"),
        )
    )


def find_repeats(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve every row of ``rows`` (doc_id, digest) to the document that stays.

    Adds keep_id, group_size and kept.  Rows whose digest is in ``index`` take
    its winner; the others are grouped by digest, and the largest doc_id stays.
    Of repeated rows with the winning doc_id one is kept.  Null doc_ids stay
    only in groups without any other; an empty table gives no rows.
    """
    index = checkpointed(index)
    buckets = (index.select("buckets").first() or [1])[0]
    x, y, g = (_number(F.col("digest"), i) for i in (1, 2, 3))
    seed = F.element_at("seeds", (F.pmod(g, F.floor(F.size("slots") / GROUP) + 1) + 1).cast("int"))
    slot = F.pmod(F.pmod(x * seed + y, F.lit(_PRIME)), F.size("slots")) + 1
    found = (
        rows.select("doc_id", "digest", F.pmod(_number(F.col("digest"), 0), F.lit(buckets)).alias("bucket"))
        .join(index.drop("buckets"), "bucket", "left")
        .withColumn("entry", F.when(F.col("seeds").isNotNull(), F.element_at("slots", slot.cast("int"))))
        .withColumn("known", F.coalesce(F.col("entry.digest") == F.col("digest"), F.lit(False)))
        .select("doc_id", "digest", "entry", "known")
    )
    members = found.where("known").select("doc_id", "digest", "entry.keep_id", "entry.group_size")
    alike = Window.partitionBy("digest")
    others = found.where("not known").select(
        "doc_id",
        "digest",
        F.max("doc_id").over(alike).alias("keep_id"),
        F.count(F.lit(1)).over(alike).alias("group_size"),
    )
    same_row = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("keep_id"))
    return members.unionByName(others).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (same_row == 1)
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every row of ``documents``, which of its identical texts stays (the largest doc_id)."""
    rows = checkpointed(
        read_table(spark, data_dir, "documents").select("doc_id", text_digest("text").alias("digest"))
    )
    found = find_repeats(rows, build_index(repeated_digests(rows)))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: The same result by plain grouping, in DuckDB SQL.
DOCUMENT_REPEATS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
