"""Jobs that look back at bills and unusual days, and ahead to the next day's load.

They read the hourly reports in ``meter_load``, like :mod:`tessera.plans.meters`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import MICROS_PER_HOUR, ntz_as_utc_micros
from tessera.operators import meters as ops
from tessera.plans.meters import MERGED_HOURS_SQL
from tessera.session import read_table

#: Hours between the end of a month and its bill.
BILLING_DELAY = 24
#: Deviations from its profile above which an hour's load is unusual.
UNUSUAL = 3.0
#: Days whose loads are averaged into a forecast.
FORECAST_DAYS = 7


def bill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and month: the cost when the bill was drawn up, the cost known now,
    and what late and corrected reports leave to settle.

    Both states of an hour come from one pass over its reports.
    """
    reports = read_table(spark, data_dir, "meter_load").withColumn("month", F.trunc("ts", "month"))
    month_end = ntz_as_utc_micros(F.add_months("month", 1).cast("timestamp_ntz"))
    in_time = F.unix_micros("received_at") <= month_end + BILLING_DELAY * MICROS_PER_HOUR
    hours = reports.groupBy("meter_id", "month", "ts").agg(
        F.max(ops.report_order()).alias("now"),
        F.max(F.when(in_time, ops.report_order())).alias("billed"),
    )
    changed = ~(
        F.col("now.load_kw").eqNullSafe(F.col("billed.load_kw"))
        & F.col("now.price").eqNullSafe(F.col("billed.price"))
    )
    late = F.col("billed").isNull()
    costs = hours.groupBy("meter_id", "month").agg(
        *(
            F.coalesce(F.sum(F.col(f"{state}.load_kw") * F.col(f"{state}.price")), F.lit(0.0)).alias(name)
            for state, name in (("billed", "billed_cost"), ("now", "current_cost"))
        ),
        F.count_if(late).alias("late_hours"),
        F.count_if(~late & changed).alias("changed_hours"),
    )
    # Adding 0 turns a rounded -0 into 0.
    correction = F.round(F.col("current_cost") - F.col("billed_cost"), 6) + F.lit(0.0)
    return costs.select(
        "meter_id", "month", "billed_cost", "current_cost", correction.alias("correction"), "late_hours", "changed_hours"
    )


def meter_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter-day: the hours whose load lies far from the meter's usual load at that
    time of day, to flag faulty or unusual days."""
    load = F.col("load_kw")
    hours = (
        ops.merged_hours(read_table(spark, data_dir, "meter_load"))
        .where(load.isNotNull() & ~F.isnan(load) & (F.abs(load) < float("inf")))
        .withColumn("hour", F.hour("ts"))
    )
    profile = Window.partitionBy("meter_id", "hour")
    alike = F.min(load).over(profile) == F.max(load).over(profile)
    distance = F.abs(load - F.avg(load).over(profile)) / F.stddev_samp(load).over(profile)
    judged = hours.withColumn("distance", F.when(alike, 0.0).otherwise(distance))
    return judged.groupBy(*ops.DAY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.count_if(F.col("distance") > UNUSUAL).cast("int").alias("unusual_hours"),
        F.sort_array(F.collect_list(F.when(F.col("distance") > UNUSUAL, F.col("hour")))).alias("unusual_at"),
        F.max("distance").alias("max_distance"),
    )


def next_day_forecast(hours: DataFrame) -> DataFrame:
    """Merged-hour rows for the day after each meter's last one.

    The load of an hour is its mean over the last FORECAST_DAYS dates, at least 0;
    the price is the latest one known at that hour.  Hours without either are left out.
    """
    last_days = hours.groupBy("meter_id").agg(F.date_add(F.max("day"), 1).alias("planned"))
    recent = F.col("day") >= F.date_sub("planned", FORECAST_DAYS)
    priced = F.col("price").isNotNull()
    return (
        hours.join(last_days, "meter_id")
        .groupBy("meter_id", F.col("planned").alias("day"), F.hour("ts").alias("hour"))
        .agg(
            F.avg(F.when(recent, F.col("load_kw"))).alias("mean_load"),
            F.max_by("price", F.when(priced, F.col("ts"))).alias("price"),
        )
        .where(F.col("mean_load").isNotNull() & priced)
        .select(
            "meter_id",
            "day",
            F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("ts"),
            F.greatest(F.lit(0.0), "mean_load").alias("load_kw"),
            "price",
        )
    )


def next_day_shift_plan(
    spark: SparkSession, data_dir: str, budget: float = 20.0, max_increase: float = 20.0
) -> DataFrame:
    """Forecast every meter's next day by the hour, and plan how to shift that load to cheaper hours."""
    days = next_day_forecast(ops.merged_hours(read_table(spark, data_dir, "meter_load")))
    plan = ops.heuristic_shift_of(days, budget).withColumnRenamed("shifted_load", "heuristic_load")
    return ops.optimal_shift_of(plan, max_increase).select(
        "meter_id",
        "ts",
        F.col("load_kw").alias("forecast"),
        "price",
        "heuristic_load",
        F.col("shifted_load").alias("optimal_load"),
    )


# --- SQL statements of the same results, for DuckDB over the same tables --------

BILL_CORRECTIONS_SQL = f"""
WITH billed AS (
  SELECT meter_id, ts, load_kw, price FROM ({MERGED_HOURS_SQL.replace(
      "FROM meter_load", '''FROM meter_load
      WHERE epoch_us(received_at) <= epoch_us(date_trunc('month', ts) + INTERVAL 1 MONTH + INTERVAL 24 HOUR)'''
  )})),
h AS (SELECT n.*, b.ts IS NULL AS late, b.load_kw AS old_load, b.price AS old_price
      FROM ({MERGED_HOURS_SQL}) n LEFT JOIN billed b ON b.meter_id = n.meter_id AND b.ts = n.ts)
SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month,
       coalesce(sum(old_load * old_price), 0) AS billed_cost,
       coalesce(sum(load_kw * price), 0) AS current_cost,
       round(coalesce(sum(load_kw * price), 0) - coalesce(sum(old_load * old_price), 0), 6) + 0 AS correction,
       count(*) FILTER (WHERE late) AS late_hours,
       count(*) FILTER (WHERE NOT late AND (load_kw IS DISTINCT FROM old_load OR price IS DISTINCT FROM old_price))
         AS changed_hours
FROM h GROUP BY ALL
"""

METER_UNUSUAL_DAYS_SQL = f"""
WITH h AS (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM ({MERGED_HOURS_SQL}) WHERE isfinite(load_kw)),
d AS (SELECT *, CASE WHEN min(load_kw) OVER p = max(load_kw) OVER p THEN 0
                ELSE abs(load_kw - avg(load_kw) OVER p) / stddev_samp(load_kw) OVER p END AS distance
      FROM h WINDOW p AS (PARTITION BY meter_id, hour))
SELECT meter_id, day, CAST(count(*) AS INTEGER) AS hours,
       CAST(count(*) FILTER (WHERE distance > 3) AS INTEGER) AS unusual_hours,
       coalesce(list(hour ORDER BY hour) FILTER (WHERE distance > 3), []) AS unusual_at,
       max(distance) AS max_distance
FROM d GROUP BY meter_id, day
"""
