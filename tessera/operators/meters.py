"""Hourly meter loads: merging revised reports, calendars, daily costs and load shifting.

Layout: every per-day computation (costs, peaks, both shifting methods) needs
all hours of one meter-day together, and a meter-day has at most 24 merged
hours.  :func:`merged_hours` therefore hash-partitions the raw reports once by
``(meter_id, day)``; the merge (grouped by meter, day and hour) and every later
window or aggregate keyed by meter-day reuse that partitioning, so a whole
load-shift report costs a single shuffle of the raw reports.  Groups are
bounded by the 24 hours of a day, so one very large meter is spread over its
days rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.energy import daily_sine_load, keyed_noise, tariff
from tessera.functions.time import MICROS_PER_HOUR, ntz_as_utc_micros

DAY_KEY = ["meter_id", "day"]


def report_order() -> Column:
    """What ranks the reports of one hour; the largest is current (see :func:`merged_hours`)."""
    return F.struct(
        F.col("received_at"),
        F.col("load_kw").isNotNull(),
        F.col("load_kw"),
        F.col("price").isNotNull(),
        F.col("price"),
    )


def merged_hours(reports: DataFrame) -> DataFrame:
    """One current row per (meter_id, ts) from raw hourly reports.

    The current report is the one received last; among reports received at the
    same instant, one with a load wins, then the larger load, then one with a
    price (then the larger price, so the choice never depends on row order).
    ``reports`` counts every raw row of the key, repeats included.
    """
    return (
        reports.withColumn("day", F.to_date("ts"))
        .repartition(*DAY_KEY)
        .groupBy("meter_id", "day", "ts")
        .agg(F.max(report_order()).alias("_cur"), F.count(F.lit(1)).alias("reports"))
        .select(
            "meter_id",
            "day",
            "ts",
            F.col("_cur.load_kw").alias("load_kw"),
            F.col("_cur.price").alias("price"),
            F.col("_cur.received_at").alias("received_at"),
            "reports",
        )
    )


def hour_grid(meters: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Every hour from ``first_day`` 00:00 to ``last_day`` 23:00 for each meter."""
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    stop = F.timestamp_add("HOUR", F.lit(23), F.lit(last_day).cast("date").cast("timestamp_ntz"))
    return meters.select(
        "meter_id", F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )


def hourly_calendar_of(hours: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """A complete hourly calendar per meter with the merged load attached where reported."""
    grid = hour_grid(hours.select("meter_id").distinct(), first_day, last_day)
    known = hours.select("meter_id", "ts", "load_kw", "price", F.lit(True).alias("reported"))
    return grid.join(known, ["meter_id", "ts"], "left").select(
        "meter_id",
        "ts",
        "load_kw",
        "price",
        F.coalesce(F.col("reported"), F.lit(False)).alias("reported"),
    )


def synthetic_profile(grid: DataFrame, seed: int = 0, std: float = 10.0) -> DataFrame:
    """Stand-in load and tariff for each (meter_id, ts): the daily sine pattern plus
    seeded normal noise drawn from the row key, and the two-level tariff."""
    noise = keyed_noise(seed, std, F.col("meter_id"), ntz_as_utc_micros(F.col("ts")))
    if std == 0:
        noise = None
    return grid.select(
        "meter_id",
        "ts",
        daily_sine_load(F.col("ts"), noise).alias("load_forecast"),
        tariff(F.col("ts")).alias("energy_price"),
    )


def coverage(hours: DataFrame) -> DataFrame:
    """Per meter: first and last reporting day, days reported, hours expected and missing."""
    agg = hours.groupBy("meter_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").cast("int").alias("days"),
        F.count(F.lit(1)).alias("reported_hours"),
        F.count_if(F.col("load_kw").isNull()).alias("null_load_hours"),
    )
    expected = (F.datediff("last_day", "first_day") + 1).cast("long") * 24
    return agg.select(
        "meter_id",
        "first_day",
        "last_day",
        "days",
        expected.alias("expected_hours"),
        "reported_hours",
        (expected - F.col("reported_hours")).alias("missing_hours"),
        "null_load_hours",
    )


def priced_hours(hours: DataFrame) -> DataFrame:
    """Merged hours that carry both a load and a price."""
    return hours.where(F.col("load_kw").isNotNull() & F.col("price").isNotNull())


def daily_cost(hours: DataFrame, penalty: float = 1000.0) -> DataFrame:
    """Cost of each meter-day at its hourly prices, plus ``penalty`` per unit of negative load."""
    neg = F.when(F.col("load_kw") < 0, -F.col("load_kw")).otherwise(F.lit(0.0))
    return (
        priced_hours(hours)
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum(F.col("load_kw") * F.col("price")).alias("cost"),
            F.sum(neg).alias("negative_load"),
        )
        .withColumn("objective", F.col("cost") + F.lit(penalty) * F.col("negative_load"))
    )


def daily_peak(hours: DataFrame) -> DataFrame:
    """Per meter-day: hours with a load, total, peak load and the earliest hour holding it."""
    best = F.max(F.struct(F.col("load_kw"), -ntz_as_utc_micros(F.col("ts")), F.col("ts")))
    return (
        hours.where(F.col("load_kw").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum("load_kw").alias("total_load"),
            best.alias("_best"),
        )
        .select(
            *DAY_KEY,
            "hours",
            "total_load",
            F.col("_best.load_kw").alias("peak_load"),
            F.col("_best.ts").alias("peak_ts"),
        )
    )


def report_delays(reports: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per meter: raw reports, late reports, corrected hours and the largest delay.

    The delay of a report is its arrival time minus the end of its hour, with the
    hour's wall-clock time read as UTC.
    """
    end_of_hour = ntz_as_utc_micros(F.col("ts")) + F.lit(MICROS_PER_HOUR)
    delay_h = (F.unix_micros("received_at") - end_of_hour).cast("double") / F.lit(float(MICROS_PER_HOUR))
    per_hour = (
        reports.withColumn("_delay_h", delay_h)
        .groupBy("meter_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("_reports"),
            F.count_if(F.col("_delay_h") > late_after_hours).alias("_late"),
            F.max("_delay_h").alias("_max_delay"),
            (F.countDistinct("load_kw") + F.max(F.col("load_kw").isNull().cast("int"))).alias(
                "_values"
            ),
        )
    )
    return per_hour.groupBy("meter_id").agg(
        F.sum("_reports").alias("reports"),
        F.sum("_late").alias("late_reports"),
        F.count_if(F.col("_values") > 1).alias("corrected_hours"),
        F.max("_max_delay").alias("max_delay_hours"),
    )


# --- load shifting ---------------------------------------------------------------


def shiftable_days(hours: DataFrame) -> DataFrame:
    """Priced merged hours of the meter-days that have no negative load."""
    day = Window.partitionBy(*DAY_KEY)
    return (
        priced_hours(hours)
        .withColumn("_neg", F.count_if(F.col("load_kw") < 0).over(day))
        .where(F.col("_neg") == 0)
        .drop("_neg")
    )


def heuristic_shift_of(hours: DataFrame, budget: float = 20.0) -> DataFrame:
    """Move up to ``budget`` per meter-day from its dearest hours to its cheapest.

    Peak hours hold the day's highest price and off-peak hours its lowest; with a
    single price every hour is both and both adjustments apply.  With P the peak
    load, m = min(budget, P) is taken from peak hours in proportion to their load
    and spread evenly over the off-peak hours.  Adds ``shifted_load`` and
    ``heuristic_moved`` (= m).
    """
    day = Window.partitionBy(*DAY_KEY)
    is_peak = F.col("price") == F.max("price").over(day)
    is_off = F.col("price") == F.min("price").over(day)
    out = (
        hours.withColumn("_peak", is_peak)
        .withColumn("_off", is_off)
        .withColumn("_P", F.sum(F.when(F.col("_peak"), F.col("load_kw")).otherwise(0.0)).over(day))
        .withColumn("_noff", F.count_if(F.col("_off")).over(day))
        .withColumn("heuristic_moved", F.least(F.lit(budget), F.col("_P")))
    )
    take = F.when(
        F.col("_peak") & (F.col("_P") > 0),
        F.col("heuristic_moved") * F.col("load_kw") / F.col("_P"),
    ).otherwise(F.lit(0.0))
    give = F.when(F.col("_off"), F.col("heuristic_moved") / F.col("_noff")).otherwise(F.lit(0.0))
    return out.withColumn("shifted_load", F.col("load_kw") - take + give).drop(
        "_peak", "_off", "_P", "_noff"
    )


def optimal_shift_of(hours: DataFrame, max_increase: float = 20.0) -> DataFrame:
    """A cheapest schedule per meter-day with the same total load, no negative hour and
    at most ``max_increase`` added to any hour.

    This is a linear program whose optimum fills the cheapest hours first.  Hours
    of equal price form a tier with load L, n hours and capacity C = L + n * cap;
    with E the day's load and B the capacity of all cheaper tiers, the tier holds
    T = clamp(E - B, 0, C).  When T >= L each hour gains (T - L) / n, otherwise
    each hour is scaled by T / L.  Requires non-negative loads (see
    :func:`shiftable_days`).  Adds ``shifted_load`` and ``optimal_gain`` (the
    positive part of the hour's change).
    """
    if max_increase < 0:
        raise ValueError("max_increase must be non-negative")
    day = Window.partitionBy(*DAY_KEY)
    tier = Window.partitionBy(*DAY_KEY, "price")
    cheaper_or_equal = day.orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cap = F.col("load_kw") + F.lit(max_increase)
    out = (
        hours.withColumn("_E", F.sum("load_kw").over(day))
        .withColumn("_L", F.sum("load_kw").over(tier))
        .withColumn("_n", F.count(F.lit(1)).over(tier))
        .withColumn("_C", F.sum(cap).over(tier))
        .withColumn("_B", F.sum(cap).over(cheaper_or_equal) - F.col("_C"))
        .withColumn("_T", F.least(F.col("_C"), F.greatest(F.lit(0.0), F.col("_E") - F.col("_B"))))
    )
    shifted = F.when(
        F.col("_T") >= F.col("_L"), F.col("load_kw") + (F.col("_T") - F.col("_L")) / F.col("_n")
    ).otherwise(F.col("load_kw") * F.col("_T") / F.col("_L"))
    return (
        out.withColumn("shifted_load", shifted)
        .withColumn("optimal_gain", F.greatest(F.lit(0.0), F.col("shifted_load") - F.col("load_kw")))
        .drop("_E", "_L", "_n", "_C", "_B", "_T")
    )


def shift_report(hours: DataFrame, budget: float = 20.0, max_increase: float = 20.0) -> DataFrame:
    """Per meter-day: original cost, heuristic and optimal costs and the energy each moves."""
    days = shiftable_days(hours)
    heur = heuristic_shift_of(days, budget).withColumnRenamed("shifted_load", "_heur")
    both = optimal_shift_of(heur, max_increase)
    price = F.col("price")
    return both.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("load_kw").alias("total_load"),
        F.sum(F.col("load_kw") * price).alias("original_cost"),
        F.sum(F.col("_heur") * price).alias("heuristic_cost"),
        F.sum(F.col("shifted_load") * price).alias("optimal_cost"),
        F.max("heuristic_moved").alias("heuristic_moved"),
        F.sum("optimal_gain").alias("optimal_moved"),
    )


def monthly_totals(report: DataFrame) -> DataFrame:
    """Per meter and calendar month: summed costs of the three schedules and savings."""
    return (
        report.groupBy("meter_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("original_cost").alias("original_cost"),
            F.sum("heuristic_cost").alias("heuristic_cost"),
            F.sum("optimal_cost").alias("optimal_cost"),
        )
        .withColumn("heuristic_saving", F.col("original_cost") - F.col("heuristic_cost"))
        .withColumn("optimal_saving", F.col("original_cost") - F.col("optimal_cost"))
    )

