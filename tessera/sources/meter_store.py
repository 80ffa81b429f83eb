"""A stored table of current hourly meter readings, kept by merging batches of reports.

Layout below the store folder:

* ``log/`` holds every raw report, partitioned by ``day`` and ``batch``.  A batch
  is written with dynamic partition overwrite, so merging the same batch again
  replaces its own files and changes nothing.
* ``current/`` holds one merged row per (meter_id, ts), partitioned by ``day``.
  After each merge only the days the batch touched are rebuilt from the log
  (the log read is pruned to those day partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.meters import merged_hours

REPORT_COLUMNS = ["meter_id", "ts", "load_kw", "price", "received_at"]


def merge_reports(
    spark: SparkSession, reports: DataFrame, store: str, batch_id: str
) -> DataFrame:
    """Merge one batch of raw reports into the store at ``store``; return the current table."""
    batch = reports.select(*REPORT_COLUMNS).withColumn("day", F.to_date("ts")).withColumn(
        "batch", F.lit(str(batch_id))
    )
    # Written by day: few files for each, and several where a day is large.
    (
        batch.hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(f"{store}/log")
    )
    touched = batch.select("day").distinct()
    log = spark.read.parquet(f"{store}/log")
    affected = log.join(F.broadcast(touched), "day", "left_semi").select(*REPORT_COLUMNS)
    current = merged_hours(affected)
    (
        current.hint("rebalance", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{store}/current")
    )
    return read_current(spark, store)


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current table: one row per (meter_id, ts) with its report count."""
    return spark.read.parquet(f"{store}/current").select(
        "meter_id", "ts", "load_kw", "price", "received_at", "reports"
    )
