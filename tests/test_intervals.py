"""Labels of overlapping intervals against a check of every interval for every time."""

from __future__ import annotations

import random

import pytest

from tessera.operators.activity import label_samples_of
from tessera.operators.intervals import winning_segments

INTERVALS = "interval_id long, recording_id long, start_s double, end_s double, label string, priority int"


def made_up_intervals(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for i in range(260):
        start = draw.choice([draw.randint(0, 400) / 2, draw.uniform(0, 200)])
        length = draw.choice([draw.randint(-2, 6), draw.uniform(0, 3), 90, None])
        end = None if length is None and i % 40 == 0 else start + (length or 0)
        rows.append((i, i % 3, start, end, draw.choice(["standing", "walking", "running"]), draw.randint(0, 3)))
    return rows + rows[:9]


def best_label(rows, recording, time):
    covering = [(r[5], r[0], r[4]) for r in rows if r[1] == recording and r[2] <= time and (r[3] is None or time < r[3] > r[2])]
    return max(covering)[2] if covering else "unknown"


@pytest.mark.parametrize("block_ends", [7, 1 << 13])
def test_segments_hold_the_winning_label(spark, block_ends):
    rows = made_up_intervals(block_ends)
    segments = winning_segments(spark.createDataFrame(rows, INTERVALS), block_ends).collect()
    for recording in range(3):
        own = sorted((s.start_s, s.end_s if s.end_s is not None else 1e9, s.label) for s in segments if s.recording_id == recording)
        assert all(a[1] <= b[0] for a, b in zip(own, own[1:], strict=False))
        for time in [x / 4 for x in range(-4, 1200)] + [r[2] for r in rows] + [r[3] for r in rows if r[3]]:
            held = [label for start, end, label in own if start <= time < end]
            assert (held or ["unknown"]) == [best_label(rows, recording, time)]


def test_every_sample_gets_the_label_of_its_time(spark):
    rows = made_up_intervals(3)
    draw = random.Random(1)
    times = [draw.choice([draw.randint(-4, 1000) / 2, draw.uniform(-5, 500)]) for _ in range(3000)] + [1e18, -1e18]
    samples = [(i % 4, i, t, "kept") for i, t in enumerate(times)]
    found = label_samples_of(
        spark.createDataFrame(samples, "recording_id long, line_no long, time_s double, note string"),
        spark.createDataFrame(rows, INTERVALS),
    )
    assert found.columns == ["recording_id", "line_no", "time_s", "note", "activity"]
    expected = [(*s, best_label(rows, s[0], s[2])) for s in samples]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    assert label_samples_of(spark.createDataFrame(samples, found.drop("activity").schema), spark.createDataFrame([], INTERVALS)).where(
        "activity = 'unknown'"
    ).count() == len(samples)


def test_samples_stay_where_they_are_while_they_are_labelled(spark):
    rows = [(i, 1, 10.0 * i, 10.0 * i + 5, "walking", 0) for i in range(40)]
    samples = spark.range(0, 4000, 1, 4).selectExpr("1L AS recording_id", "id AS line_no", "id / 10D AS time_s")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = label_samples_of(samples, spark.createDataFrame(rows, INTERVALS))
        assert found.where("activity = 'walking'").count() == 2000
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan and "Window" not in plan


def test_crowded_buckets_are_labelled_like_others(spark):
    # 600 short intervals in the first minute, one long one before and after them
    rows = [(i, 1, i / 10, i / 10 + 0.05, "walking", 1) for i in range(600)] + [(900, 1, -100.0, 200.0, "standing", 0)]
    samples = [(1, i, i / 40 - 120) for i in range(14_000)]
    found = label_samples_of(
        spark.createDataFrame(samples, "recording_id long, line_no long, time_s double"), spark.createDataFrame(rows, INTERVALS)
    )
    assert {r.line_no: r.activity for r in found.collect()} == {s[1]: best_label(rows, 1, s[2]) for s in samples}
