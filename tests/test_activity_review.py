"""Bouts against a plain run-length version, and the laws of timelines and splits by subject."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import activity as act
from tessera.plans import accel, activity_review


@pytest.mark.parametrize("chunk_rows", [7, 1 << 15])
def test_bouts_are_runs_of_one_activity(spark, chunk_rows):
    draw = random.Random(chunk_rows)
    labels = [(r, name) for r in (1, 2) for _ in range(40) for name in [draw.choice(["walking", "standing", "unknown"])] * draw.randint(1, 9)]
    rows = [(r, i, i / 10, name) for r, own in itertools.groupby(labels, lambda x: x[0]) for i, (_, name) in enumerate(own)]
    steps = [row for row in rows if draw.random() < 0.3]
    found = act.bouts_of(
        spark.createDataFrame(rows, "recording_id long, idx long, time_s double, activity string"),
        spark.createDataFrame([s[:2] for s in steps], "recording_id long, idx long"),
        chunk_rows,
    )
    expected = []
    for recording in (1, 2):
        runs = [list(g) for _, g in itertools.groupby((r for r in rows if r[0] == recording), lambda r: r[3])]
        for number, run in enumerate((r for r in runs if r[0][3] != "unknown"), 1):
            own = [s[2] for s in steps if s in run]
            pace = round(60 * (len(own) - 1) / (own[-1] - own[0]), 6) if len(own) > 1 else None
            expected.append((recording, number, run[0][3], run[0][2], run[-1][2], len(run), len(own), pace))
    got = [(*r[:7], r[7] and round(r[7], 6)) for r in found.collect()]
    assert sorted(got) == expected


def test_bouts_add_up_to_the_counts_per_activity(spark, sf0001):
    bouts = activity_review.activity_bouts(spark, sf0001).groupBy("recording_id", "activity")
    totals = {r[:2]: r[2:] for r in bouts.agg(F.sum("samples"), F.sum("steps")).collect()}
    samples = {r[:2]: r.samples for r in accel.activity_counts(spark, sf0001).collect()}
    steps = {(r.recording_id, r.activity): r.n_peaks for r in accel.cadence_by_activity(spark, sf0001).collect()}
    assert totals and totals == {k: (n, steps.get(k, 0)) for k, n in samples.items()}


def test_timeline_covers_every_second(spark, sf0001):
    found = activity_review.activity_timeline(spark, sf0001, num_trees=20).cache()
    sizes = {
        r.recording_id: r.n_samples // int(r.fs)
        for r in accel.sampling_rate(spark, sf0001).where("fs > 4").collect()
        if r.n_samples >= int(r.fs)
    }
    per = found.groupBy("recording_id").agg(F.count("*"), F.min("block_no"), F.max("block_no"), F.countDistinct("block_no"))
    assert {r[0]: r[1:] for r in per.collect()} == {i: (n, 0, n - 1, n) for i, n in sizes.items()}
    assert found.where("predicted IS NULL OR predicted = 'unknown' OR end_s < start_s").count() == 0
    right = found.where("annotated <> 'unknown'").agg(F.avg((F.col("annotated") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.85


@pytest.mark.parametrize("subjects,tested", [(1, 1), (2, 1), (10, 3), (31, 9)])
def test_subjects_stay_on_one_side(spark, subjects, tested):
    windows = spark.range(subjects * 5).selectExpr("id", f"concat('s', id % {subjects}) AS subject")
    split = activity_review.split_by_subject(windows)
    sides = split.groupBy("subject").agg(F.collect_set("split").alias("sides"), F.count("*").alias("n")).collect()
    assert len(sides) == subjects and all(len(s.sides) == 1 and s.n == 5 for s in sides)
    assert sum(s.sides == ["test"] for s in sides) == tested


def test_accuracy_for_people_seen_and_unseen(spark, sf0001):
    found = {r.split: r for r in activity_review.activity_unseen_subjects(spark, sf0001, num_trees=10).collect()}
    assert set(found) == {"windows", "subjects"}
    assert found["windows"].windows == found["subjects"].windows > found["windows"].test_windows > 0
    assert found["subjects"].shared_subjects == 0
    assert found["windows"].accuracy > 0.85
