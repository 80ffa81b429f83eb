"""Hand-worked load-shifting cases, a noise-free synthetic day and merge rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import meters as ops

CASES = [
    # loads, prices, limit, heuristic schedule, optimal cost, costs (original, heuristic, optimal)
    ([10, 20, 30, 40], [1, 1, 2, 2], 14, [17, 27, 24, 32], (170, 156, 142)),
    ([10, 10, 10], [1, 2, 3], 4, [14, 10, 6], (60, 52, 48)),
    ([10, 30], [1, 1], 8, [12, 28], (40, 40, 40)),
    ([10, 3], [1, 2], 20, [13, 0], (16, 13, 13)),
    ([10, 0], [1, 2], 20, [10, 0], (10, 10, 10)),
]


def _hours(spark, loads, prices):
    start = dt.datetime(2024, 1, 1)
    rows = [
        (1, start + dt.timedelta(hours=h), float(load), float(price))
        for h, (load, price) in enumerate(zip(loads, prices))
    ]
    df = spark.createDataFrame(rows, "meter_id long, ts timestamp_ntz, load_kw double, price double")
    return df.withColumn("day", F.to_date("ts"))


@pytest.mark.parametrize("loads,prices,limit,heuristic,costs", CASES)
def test_shift_cases(spark, loads, prices, limit, heuristic, costs):
    hours = _hours(spark, loads, prices)
    heur = ops.heuristic_shift_of(hours, budget=limit).orderBy("ts").collect()
    assert [round(r.shifted_load, 9) for r in heur] == heuristic
    opt = ops.optimal_shift_of(hours, max_increase=limit).orderBy("ts").collect()
    assert sum(r.shifted_load for r in opt) == pytest.approx(sum(loads))
    for r, load in zip(opt, loads):
        assert -1e-9 <= r.shifted_load <= load + limit + 1e-9
    rep = ops.shift_report(hours, budget=limit, max_increase=limit).collect()[0]
    assert (rep.original_cost, rep.heuristic_cost, rep.optimal_cost) == pytest.approx(costs)


def test_optimal_matches_exhaustive_search(spark):
    import itertools
    import random

    rng = random.Random(7)
    for _ in range(15):
        n = rng.randint(2, 5)
        loads = [rng.randint(0, 6) for _ in range(n)]
        prices = [rng.choice([1, 2, 3]) for _ in range(n)]
        cap = rng.randint(0, 4)
        total = sum(loads)
        best = min(
            sum(p * s for p, s in zip(prices, sched))
            for sched in itertools.product(*[range(0, l + cap + 1) for l in loads])
            if sum(sched) == total
        )
        rep = ops.shift_report(_hours(spark, loads, prices), max_increase=cap).collect()[0]
        assert rep.optimal_cost == pytest.approx(best)


def test_noise_free_day(spark):
    meters = spark.createDataFrame([(1,)], "meter_id long")
    grid = ops.hour_grid(meters, "2024-01-01", "2024-01-01")
    prof = ops.synthetic_profile(grid, std=0.0).select(
        "meter_id", "ts", F.col("load_forecast").alias("load_kw"), F.col("energy_price").alias("price")
    ).withColumn("day", F.to_date("ts"))
    rep = ops.shift_report(prof).collect()[0]
    assert rep.total_load == pytest.approx(4800.0)
    assert rep.original_cost == pytest.approx(524.0453, abs=1e-4)
    assert rep.heuristic_cost == pytest.approx(522.0453, abs=1e-4)
    assert rep.optimal_cost == pytest.approx(484.0453, abs=1e-4)
    peak_hours = prof.where(F.hour("ts").between(17, 20)).agg(F.sum("load_kw")).collect()[0][0]
    assert peak_hours == pytest.approx(440.4526, abs=1e-4)


def test_synthetic_noise_is_seeded_and_partition_free(spark):
    meters = spark.createDataFrame([(i,) for i in range(40)], "meter_id long")
    grid = ops.hour_grid(meters, "2024-01-01", "2024-01-10")
    a = ops.synthetic_profile(grid.repartition(3)).orderBy("meter_id", "ts").collect()
    b = ops.synthetic_profile(grid.repartition(7)).orderBy("meter_id", "ts").collect()
    assert a == b
    noise = [r.load_forecast for r in a]
    assert min(noise) >= 0
    stats = ops.synthetic_profile(grid).withColumn(
        "_e", F.col("load_forecast") - ops.daily_sine_load(F.col("ts"))
    ).where(F.col("load_forecast") > 50).agg(F.avg("_e"), F.stddev("_e")).collect()[0]
    assert abs(stats[0]) < 1.0 and 9.0 < stats[1] < 11.0


def test_merge_prefers_latest_then_loaded_then_larger(spark):
    ts = dt.datetime(2024, 1, 1, 5)
    t1 = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 3, 6, tzinfo=dt.timezone.utc)
    rows = [
        (1, ts, 5.0, 0.1, t1),
        (1, ts, 5.0, 0.1, t1),  # a repeated report
        (1, ts, None, 0.1, t2),
        (1, ts, 7.0, None, t2),
        (1, ts, 6.0, 0.2, t2),
    ]
    df = spark.createDataFrame(
        rows, "meter_id long, ts timestamp_ntz, load_kw double, price double, received_at timestamp"
    )
    out = ops.merged_hours(df).collect()
    assert len(out) == 1
    assert (out[0].load_kw, out[0].price, out[0].reports) == (7.0, None, 5)


def test_store_merge_is_idempotent_and_keeps_latest(spark, tmp_path):
    from tessera.sources.meter_store import merge_reports

    ts = dt.datetime(2024, 1, 1, 5)
    first = spark.createDataFrame(
        [(1, ts, 5.0, 0.1, dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)),
         (2, ts, 3.0, 0.1, dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc))],
        "meter_id long, ts timestamp_ntz, load_kw double, price double, received_at timestamp",
    )
    store = str(tmp_path / "store")
    once = sorted(merge_reports(spark, first, store, "b1").collect())
    twice = sorted(merge_reports(spark, first, store, "b1").collect())
    assert once == twice
    late = spark.createDataFrame(
        [(1, ts, 9.0, 0.2, dt.datetime(2024, 1, 4, 6, tzinfo=dt.timezone.utc))],
        "meter_id long, ts timestamp_ntz, load_kw double, price double, received_at timestamp",
    )
    now = {r.meter_id: r for r in merge_reports(spark, late, store, "b2").collect()}
    assert (now[1].load_kw, now[1].reports) == (9.0, 2)
    assert (now[2].load_kw, now[2].reports) == (3.0, 1)


def test_costliest_days_come_from_the_period_alone(spark, data_root):
    from tessera.plans import meters

    folder = f"{data_root}/sf0.001"
    report = meters.load_shift_report(spark, folder).where("day >= '2024-02-01' AND day < '2024-02-11'").collect()
    expected = sorted(report, key=lambda r: (-r.original_cost, r.day, r.meter_id))[:7]
    found = meters.costliest_days_in_period(spark, folder, "2024-02-01", "2024-02-11", 7).orderBy("rank").collect()
    assert [(r.meter_id, r.day, r["rank"]) for r in found] == [(r.meter_id, r.day, i + 1) for i, r in enumerate(expected)]
    assert meters.costliest_days_in_period(spark, folder, "2030-01-01", "2030-02-01").count() == 0
