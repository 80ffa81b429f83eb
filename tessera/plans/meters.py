"""Jobs over hourly meter reports (table ``meter_load``).

Reports repeat, get corrected and arrive late, so every job except the
freshness report starts from the merged hours: one current row per meter and
hour (see :func:`tessera.operators.meters.merged_hours`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import meters as ops
from tessera.operators import tables
from tessera.session import fresh_dir, read_table
from tessera.sources.meter_store import merge_reports

SPAN_FIRST_DAY = "2024-01-01"
SPAN_LAST_DAY = "2024-03-31"

HOUR_COLUMNS = ["meter_id", "ts", "load_kw", "price"]


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merged_hours(read_table(spark, data_dir, "meter_load"))


def meter_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all reports into a stored current-hour table and return that table."""
    store = fresh_dir(spark, "meter_store")
    return merge_reports(spark, read_table(spark, data_dir, "meter_load"), store, "initial")


def hourly_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: str = SPAN_FIRST_DAY,
    last_day: str = SPAN_LAST_DAY,
) -> DataFrame:
    """Every hour of the span for every meter, with the merged load where reported."""
    return ops.hourly_calendar_of(_hours(spark, data_dir), first_day, last_day)


def meter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: reporting days, expected hours and missing hours."""
    return ops.coverage(_hours(spark, data_dir))


def synthetic_load_profile(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    std: float = 10.0,
    first_day: str = SPAN_FIRST_DAY,
    last_day: str = SPAN_LAST_DAY,
) -> DataFrame:
    """Stand-in sine-pattern load with seeded noise and the two-level tariff, per meter-hour."""
    meters = read_table(spark, data_dir, "meter_load").select("meter_id").distinct()
    return ops.synthetic_profile(ops.hour_grid(meters, first_day, last_day), seed, std)


def daily_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and penalised objective of each meter-day's merged load."""
    return ops.daily_cost(_hours(spark, data_dir))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter-day: total load, peak hourly load and the earliest hour holding it."""
    return ops.daily_peak(_hours(spark, data_dir))


def late_meter_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: how many reports arrived more than a day late, corrections and worst delay."""
    return ops.report_delays(read_table(spark, data_dir, "meter_load"))


def heuristic_shift(spark: SparkSession, data_dir: str, budget: float = 20.0) -> DataFrame:
    """Hourly schedule after the dearest-to-cheapest heuristic, for every shiftable meter-day."""
    days = ops.shiftable_days(_hours(spark, data_dir))
    return ops.heuristic_shift_of(days, budget).select(*HOUR_COLUMNS, "shifted_load")


def optimal_shift(spark: SparkSession, data_dir: str, max_increase: float = 20.0) -> DataFrame:
    """A cheapest feasible hourly schedule for every shiftable meter-day."""
    days = ops.shiftable_days(_hours(spark, data_dir))
    return ops.optimal_shift_of(days, max_increase).select(*HOUR_COLUMNS, "shifted_load")


def load_shift_report(
    spark: SparkSession,
    data_dir: str,
    budget: float = 20.0,
    max_increase: float = 20.0,
    output: str | None = None,
) -> DataFrame:
    """Per meter-day: original, heuristic and optimal costs and the energy each moves.

    The report is written as Parquet (to ``output`` or a fresh folder below the
    checkpoint root) and returned as read back.
    """
    report = ops.shift_report(_hours(spark, data_dir), budget, max_increase)
    path = output or fresh_dir(spark, "load_shift_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def costliest_days_in_period(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-01-01",
    end_day: str = "2024-01-31",
    n: int = 5,
) -> DataFrame:
    """The ``n`` costliest meter-days from ``first_day`` up to ``end_day`` (excluded), with
    what shifting load would have made them cost.

    Only reports for hours of the period are read.  Equal costs go by the earlier
    day, then the smaller meter_id.
    """
    reports = tables.slice_period(read_table(spark, data_dir, "meter_load"), "ts", first_day, end_day)
    order = [F.desc("original_cost"), "day", "meter_id"]
    top = ops.shift_report(ops.merged_hours(reports)).orderBy(*order).limit(n)
    # at most n rows are ranked
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "meter_id",
        "day",
        "original_cost",
        "heuristic_cost",
        "optimal_cost",
    )


def monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and month: summed costs of the three schedules and the savings."""
    report = ops.shift_report(_hours(spark, data_dir))
    return ops.monthly_totals(report)


# --- SQL statements of the same results, for DuckDB over the same tables --------

MERGED_HOURS_SQL = """
SELECT meter_id, ts, CAST(ts AS DATE) AS day, load_kw, price, received_at, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC,
             (load_kw IS NOT NULL) DESC, load_kw DESC NULLS LAST,
             (price IS NOT NULL) DESC, price DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY meter_id, ts) AS reports
  FROM meter_load) WHERE rn = 1
"""

METER_LOAD_UPSERT_SQL = f"""
SELECT meter_id, ts, load_kw, price, received_at, reports FROM ({MERGED_HOURS_SQL})
"""

HOURLY_CALENDAR_SQL = f"""
WITH h AS ({MERGED_HOURS_SQL}),
g AS (SELECT m.meter_id, t.ts FROM (SELECT DISTINCT meter_id FROM meter_load) m,
      (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00',
                                     TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS ts) t)
SELECT g.meter_id, g.ts, h.load_kw, h.price, h.meter_id IS NOT NULL AS reported
FROM g LEFT JOIN h ON g.meter_id = h.meter_id AND g.ts = h.ts
"""

METER_COVERAGE_SQL = f"""
WITH h AS ({MERGED_HOURS_SQL})
SELECT meter_id, min(day) AS first_day, max(day) AS last_day,
       CAST(count(DISTINCT day) AS INTEGER) AS days,
       24 * (date_diff('day', min(day), max(day)) + 1) AS expected_hours,
       count(*) AS reported_hours,
       24 * (date_diff('day', min(day), max(day)) + 1) - count(*) AS missing_hours,
       count(*) FILTER (WHERE load_kw IS NULL) AS null_load_hours
FROM h GROUP BY meter_id
"""

DAILY_ENERGY_COST_SQL = f"""
WITH h AS ({MERGED_HOURS_SQL})
SELECT meter_id, day, CAST(count(*) AS INTEGER) AS hours, sum(load_kw * price) AS cost,
       sum(CASE WHEN load_kw < 0 THEN -load_kw ELSE 0 END) AS negative_load,
       sum(load_kw * price) + 1000 * sum(CASE WHEN load_kw < 0 THEN -load_kw ELSE 0 END) AS objective
FROM h WHERE load_kw IS NOT NULL AND price IS NOT NULL GROUP BY meter_id, day
"""

DAILY_PEAK_LOAD_SQL = f"""
WITH h AS ({MERGED_HOURS_SQL})
SELECT meter_id, day, CAST(count(*) AS INTEGER) AS hours, sum(load_kw) AS total_load,
       max(load_kw) AS peak_load, arg_min(ts, (-load_kw, ts)) AS peak_ts
FROM h WHERE load_kw IS NOT NULL GROUP BY meter_id, day
"""

LATE_METER_REPORTS_SQL = """
WITH r AS (
  SELECT meter_id, ts, load_kw,
         (epoch_us(received_at) - epoch_us(ts) - 3600000000) / 3600000000.0 AS delay_h
  FROM meter_load),
k AS (
  SELECT meter_id, ts, count(*) AS n, count(*) FILTER (WHERE delay_h > 24) AS late,
         max(delay_h) AS max_delay,
         count(DISTINCT load_kw) + max(CASE WHEN load_kw IS NULL THEN 1 ELSE 0 END) AS vals
  FROM r GROUP BY meter_id, ts)
SELECT meter_id, sum(n) AS reports, sum(late) AS late_reports,
       count(*) FILTER (WHERE vals > 1) AS corrected_hours, max(max_delay) AS max_delay_hours
FROM k GROUP BY meter_id
"""

_SHIFT_BASE_SQL = f"""
WITH h AS (SELECT * FROM ({MERGED_HOURS_SQL}) WHERE load_kw IS NOT NULL AND price IS NOT NULL),
ok AS (SELECT * FROM h WHERE NOT EXISTS
       (SELECT 1 FROM h AS n WHERE n.meter_id = h.meter_id AND n.day = h.day AND n.load_kw < 0)),
w AS (
  SELECT *, price = max(price) OVER d AS pk, price = min(price) OVER d AS off
  FROM ok WINDOW d AS (PARTITION BY meter_id, day)),
p AS (
  SELECT *, sum(CASE WHEN pk THEN load_kw ELSE 0 END) OVER d AS pl,
         count(*) FILTER (WHERE off) OVER d AS noff
  FROM w WINDOW d AS (PARTITION BY meter_id, day)),
hs AS (
  SELECT *, least(20.0, pl) AS m,
         load_kw - CASE WHEN pk AND pl > 0 THEN least(20.0, pl) * load_kw / pl ELSE 0 END
                 + CASE WHEN off THEN least(20.0, pl) / noff ELSE 0 END AS heur
  FROM p),
tiers AS (
  SELECT meter_id, day, price, sum(load_kw) AS l, count(*) AS n, sum(load_kw) + 20.0 * count(*) AS c
  FROM ok GROUP BY meter_id, day, price),
tt AS (
  SELECT *, least(c, greatest(0.0, sum(l) OVER (PARTITION BY meter_id, day)
         - coalesce(sum(c) OVER (PARTITION BY meter_id, day ORDER BY price
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS t
  FROM tiers)
"""

HEURISTIC_SHIFT_SQL = _SHIFT_BASE_SQL + """
SELECT meter_id, ts, load_kw, price, heur AS shifted_load FROM hs
"""

LOAD_SHIFT_REPORT_SQL = _SHIFT_BASE_SQL + """,
hd AS (SELECT meter_id, day, CAST(count(*) AS INTEGER) AS hours, sum(load_kw) AS total_load,
              sum(load_kw * price) AS original_cost, sum(heur * price) AS heuristic_cost,
              max(m) AS heuristic_moved
       FROM hs GROUP BY meter_id, day),
od AS (SELECT meter_id, day, sum(price * t) AS optimal_cost,
              sum(greatest(t - l, 0)) AS optimal_moved
       FROM tt GROUP BY meter_id, day)
SELECT hd.meter_id, hd.day, hours, total_load, original_cost, heuristic_cost, optimal_cost,
       heuristic_moved, optimal_moved
FROM hd JOIN od USING (meter_id, day)
"""

MONTHLY_SAVINGS_SQL = f"""
WITH r AS ({LOAD_SHIFT_REPORT_SQL})
SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       sum(original_cost) AS original_cost, sum(heuristic_cost) AS heuristic_cost,
       sum(optimal_cost) AS optimal_cost,
       sum(original_cost) - sum(heuristic_cost) AS heuristic_saving,
       sum(original_cost) - sum(optimal_cost) AS optimal_saving
FROM r GROUP BY meter_id, month
"""


def meter_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and hour of day: days with a merged load, and the mean, sample
    deviation, minimum and maximum of that load; shows which hours a shift can move.
    The mean is summed in decimal so it does not depend on the order of rows."""
    hours = _hours(spark, data_dir).where(F.col("load_kw").isNotNull())
    return hours.groupBy("meter_id", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("load_kw").try_cast("decimal(38,12)")).cast("double").alias("mean_load"),
        F.stddev_samp("load_kw").alias("std_load"),
        F.min("load_kw").alias("min_load"),
        F.max("load_kw").alias("max_load"),
    )


METER_HOUR_PROFILE_SQL = f"""
SELECT meter_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS days,
       CAST(avg(CAST(load_kw AS DECIMAL(38, 12))) AS DOUBLE) AS mean_load,
       stddev_samp(load_kw) AS std_load, min(load_kw) AS min_load, max(load_kw) AS max_load
FROM ({MERGED_HOURS_SQL}) WHERE load_kw IS NOT NULL GROUP BY ALL
"""


def meter_shift_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and month: shiftable days, original cost, optimal saving as a share of
    it, and the share of load drawn in each day's dearest hours (days with more than
    one price); meters with a high peak share and low saving are capacity-bound."""
    days = ops.shiftable_days(_hours(spark, data_dir))
    report = ops.shift_report(_hours(spark, data_dir))
    day = Window.partitionBy(*ops.DAY_KEY)
    dear = days.withColumn("_max", F.max("price").over(day)).withColumn(
        "_min", F.min("price").over(day)
    ).withColumn(
        "_peak_load",
        F.when(
            (F.col("price") == F.col("_max")) & (F.col("_max") > F.col("_min")), F.col("load_kw")
        ).otherwise(0.0),
    )
    month = F.trunc("day", "month").alias("month")
    peak = dear.groupBy("meter_id", month).agg(
        F.try_divide(F.sum("_peak_load"), F.sum("load_kw")).alias("peak_load_share")
    )
    costs = report.groupBy("meter_id", month).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("original_cost").alias("original_cost"),
        F.try_divide(F.sum("original_cost") - F.sum("optimal_cost"), F.sum("original_cost")).alias(
            "optimal_saving_share"
        ),
    )
    return costs.join(peak, ["meter_id", "month"])


METER_SHIFT_POTENTIAL_SQL = _SHIFT_BASE_SQL + """,
r AS (SELECT meter_id, day, sum(load_kw * price) AS original_cost FROM ok GROUP BY ALL),
o AS (SELECT meter_id, day, sum(price * t) AS optimal_cost FROM tt GROUP BY ALL),
pk AS (SELECT meter_id, CAST(date_trunc('month', day) AS DATE) AS month,
              sum(CASE WHEN pk AND NOT off THEN load_kw ELSE 0 END) / nullif(sum(load_kw), 0) AS peak_load_share
       FROM w GROUP BY ALL)
SELECT r.meter_id, CAST(date_trunc('month', r.day) AS DATE) AS month, count(*) AS days,
       sum(original_cost) AS original_cost,
       (sum(original_cost) - sum(optimal_cost)) / nullif(sum(original_cost), 0) AS optimal_saving_share,
       any_value(pk.peak_load_share) AS peak_load_share
FROM r JOIN o USING (meter_id, day)
JOIN pk ON pk.meter_id = r.meter_id AND pk.month = CAST(date_trunc('month', r.day) AS DATE)
GROUP BY r.meter_id, CAST(date_trunc('month', r.day) AS DATE)
"""
