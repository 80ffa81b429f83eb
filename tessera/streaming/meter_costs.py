"""Keep each meter-day's cost current while hourly reports, corrections and late
reports stream in (in arrival order; none is dropped for lateness).

The log is bucketed by day: a report can only change the cost of its own
meter-day, so after each batch the days it touched are rebuilt from all
reports logged for them (merged as in the batch merge, latest report wins)
and written over those day partitions of the cost table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.meters import daily_cost, merged_hours
from tessera.streaming.engine import (
    drain,
    file_stream,
    log_batch,
    overwrite_partitions,
    read_or_empty,
    read_touched,
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("load_kw", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def run(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every report file landed in ``source``; return the current daily costs.

    ``state`` holds the checkpoint, the report log and the cost table; running
    again with the same ``state`` resumes after the files already processed.
    """
    log_path, cost_path = f"{state}/log", f"{state}/daily_cost"

    def handle(batch: DataFrame, epoch: int) -> None:
        daily = batch.withColumn("bucket", F.to_date("ts"))
        touched = log_batch(daily, log_path, epoch)
        reports = read_touched(batch.sparkSession, log_path, daily.schema, touched).drop("bucket")
        costs = daily_cost(merged_hours(reports)).withColumn("bucket", F.col("day"))
        overwrite_partitions(costs, cost_path, ["bucket"])

    drain(file_stream(spark, source, REPORT_SCHEMA, files_per_batch=files_per_batch), handle, f"{state}/checkpoint")
    return read_costs(spark, cost_path)


COST_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("negative_load", T.DoubleType()),
        T.StructField("objective", T.DoubleType()),
    ]
)


def read_costs(spark: SparkSession, cost_path: str) -> DataFrame:
    return read_or_empty(spark, cost_path, COST_SCHEMA).select(
        "meter_id", "day", "hours", "cost", "negative_load", "objective"
    )
