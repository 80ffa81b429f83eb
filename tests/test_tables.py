"""Ordering, splits, CSV line parsing, the lookup layout and CSV round trips."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordering import dense_index_within, dense_row_number
from tessera.operators.sampling import exact_split


def test_dense_numbering_is_partition_free(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("k")
    )
    for parts in (1, 5, 13):
        got = dense_row_number(df.repartition(parts), ["k"], partitions=parts)
        assert sorted((r.k, r.row_id) for r in got.collect()) == [(k, k) for k in range(5000)]
    within = dense_index_within(df, ["g"], ["k"], name="idx", partitions=4)
    expect = df.withColumn("idx", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted(within.collect()) == sorted(expect.select("g", "k", "idx").collect())


def test_exact_split_sizes_and_determinism(spark):
    df = spark.range(0, 1003).withColumn("label", F.when(F.col("id") % 10 < 7, "a").otherwise("b"))
    a = exact_split(df.repartition(3), ["id"], 0.2, 42).where("split = 'test'")
    b = exact_split(df.repartition(11), ["id"], 0.2, 42).where("split = 'test'")
    assert a.count() == math.ceil(0.2 * 1003)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    s = exact_split(df, ["id"], 0.3, 42, stratum="label")
    counts = {r.label: (r.n, r.t) for r in s.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    assert sum(t for _, t in counts.values()) == math.ceil(0.3 * 1003)
    for n, t in counts.values():
        assert abs(t - 0.3 * n) <= 1


# CSV lines made up for the test, malformed ones included on purpose.
LINES = [
    ("f.csv", 1, "column_0,column_1,column_2,column_3,column_4\r", None),
    ("f.csv", 2, "1,2,3,4,5\r", "valid"),
    ("f.csv", 3, '"52",61, 86 ,10,37', "valid"),
    ("f.csv", 4, "\r", "skipped"),
    ("f.csv", 5, "", "skipped"),
    ("f.csv", 6, "NA,1,2,3,4", "missing value"),
    ("f.csv", 7, "1,2,3,4", "wrong field count"),
    ("f.csv", 8, "1,2,3,4,5,6", "wrong field count"),
    ("f.csv", 9, "1,2,x,4,5", "not an integer"),
    ("f.csv", 10, "1.5,2,3,4,5", "not an integer"),
    ("f.csv", 11, "99999999999,2,3,4,5", "not an integer"),
]


def test_split_moves_no_whole_rows(spark):
    df = spark.range(0, 5000, 1, 4).selectExpr("id", "id % 3 AS label", "repeat('x', 50) AS text")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = exact_split(df, ["id"], 0.3, 42, stratum="label")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the rows of the bucket that holds the cut are ranked.
    decided = plan.split("Window [row_number")[0]
    assert "SortMergeJoin" not in decided.split("BroadcastExchange")[0]


def test_split_takes_none_or_all(spark):
    df = spark.range(0, 300).selectExpr("id", "id % 3 AS label")
    for share, expected in ((0.0, {"train"}), (1.0, {"test"})):
        for stratum in (None, "label"):
            found = exact_split(df, ["id"], share, 1, stratum=stratum)
            assert found.count() == 300 and {r.split for r in found.select("split").distinct().collect()} == expected
