"""General table operators, generators and metrics on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics, tables


def test_rename_drop_coerce(spark):
    # dirty accelerometer-like cells made up for the test
    df = spark.createDataFrame(
        [("0.0", "1e3", " 2 ", "x", "keep"), ("abc", "1,5", "1.5d", "4", "k2"), ("NaN", "1", "2", "3", None)],
        "a string, b string, c string, d string, e string",
    )
    renamed = tables.rename_columns(df, ["Time", "AccX", "AccY", "AccZ"])
    assert renamed.columns == ["Time", "AccX", "AccY", "AccZ", "e"]
    typed = tables.coerce_numeric(renamed, ["Time", "AccX", "AccY"])
    rows = typed.collect()
    assert (rows[0].Time, rows[0].AccX, rows[0].AccY) == (0.0, 1000.0, 2.0)
    assert rows[1].Time is None and rows[1].AccX is None and rows[1].AccY is None
    assert tables.drop_incomplete(typed).count() == 1
    assert tables.drop_incomplete(typed, ["Time"]).count() == 1


def test_select_features_and_join_with_suffixes(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    out = tables.select_features(df, ["a", "z"], drop=["b"])
    assert out.columns == ["a"] and out.collect()[0].a == 1
    left = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id int, v double")
    right = spark.createDataFrame([(1, 11.0)], "id int, v double")
    j = {r.id: r for r in tables.join_with_suffixes(left, right, ["id"], ("_manual", "_ft")).collect()}
    assert (j[1].v_manual, j[1].v_ft, j[2].v_ft) == (10.0, 11.0, None)


def test_head_slice_counts_magnitude(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(i, base + dt.timedelta(hours=i), "w" if i % 3 else "s") for i in range(48)],
        "i int, ts timestamp_ntz, label string",
    )
    assert [r.i for r in tables.head(df, [F.col("i").desc()], 3).collect()] == [47, 46, 45]
    day = tables.slice_period(df, "ts", "2024-01-01 00:00:00", "2024-01-02 00:00:00")
    assert day.count() == 24
    counts = tables.value_counts(df, "label").collect()
    assert [(r.label, r["count"]) for r in counts] == [("w", 32), ("s", 16)]
    assert tables.drop_unusable(df, "label", "s").count() == 32
    m = spark.createDataFrame([(3.0, 4.0, 12.0)], "x double, y double, z double")
    assert m.select(tables.magnitude("x", "y", "z")).collect()[0][0] == 13.0


def test_metrics(spark):
    df = spark.createDataFrame(list(zip(list("sssww"), list("sswww"))), "label string, prediction string")
    assert metrics.accuracy(df, "label").collect()[0].accuracy == pytest.approx(0.8)
    num = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "y double, prediction double")
    assert metrics.rmse(num, "y").collect()[0].rmse == pytest.approx((2.5) ** 0.5)
