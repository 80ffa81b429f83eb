"""Filtering, peaks, windows, labels and reports on series built here, including a
forced multi-chunk run compared with the single-chunk result."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.filters import Lowpass, lowpass_response
from tessera.operators import activity as act
from tessera.operators import signal as sig
from tessera.plans.accel import prepare_lines


def test_response_follows_from_the_butterworth_coefficients():
    # 4th order, 2 Hz at 20 Hz.
    b = [0.0048243434, 0.0192973734, 0.0289460601, 0.0192973734, 0.0048243434]
    a = [1, -2.3695130072, 2.3139884144, -1.0546654059, 0.1873794924]
    expected = []
    for n in range(100):
        past = sum(a[k] * expected[n - k] for k in range(1, 5) if n >= k)
        expected.append((b[n] if n < 5 else 0.0) - past)
    assert np.allclose(lowpass_response(4, 2.0, 20.0, 100), expected, atol=1e-8)


@pytest.mark.parametrize("fs", [5.0, 50.0, 1e3, 1e5, 1e6])
def test_response_passes_a_constant_unchanged_at_any_rate(fs):
    assert lowpass_response(4, 2.0, fs).sum() == pytest.approx(1.0, abs=1e-9)


# At high rates the gain nears that of the analog filter, 1 / (1 + (freq / 2) ** 8).
@pytest.mark.parametrize(
    "freq,gain,fs", [(0, 1.0, 50.0), (1, 0.99623, 50.0), (2, 0.5, 50.0), (0, 1.0, 5e3), (1, 0.99611, 5e3), (2, 0.5, 5e3)]
)
def test_filter_gain_and_phase(freq, gain, fs):
    t = np.arange(int(40 * fs)) / fs
    x = np.sin(2 * np.pi * freq * t) if freq else np.ones_like(t)
    y = Lowpass(4, 2.0, fs).zero_phase(x)
    mid = slice(int(10 * fs), int(30 * fs))
    peak = np.max(np.abs(x[mid]))
    assert np.max(np.abs(y[mid])) / peak == pytest.approx(gain, abs=1e-5)
    # zero phase: away from the ends the output is the input scaled by the gain
    assert np.max(np.abs(y[mid] - gain * x[mid])) < 1e-4


def _recording(spark, rid, values, fs, t0=0.0):
    rows = [(rid, i + 1, t0 + i / fs, 0.0, 0.0, float(v), float(abs(v))) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "recording_id long, line_no long, time_s double, acc_x double, acc_y double, acc_z double, magnitude double",
    )


def _walk(n, fs, seed):
    """A made-up walking signal: gravity plus a 1.8 Hz step oscillation and noise."""
    rng = np.random.default_rng(seed)
    t = np.arange(n) / fs
    return 9.81 + 3 * np.sin(2 * np.pi * 1.8 * t) + rng.normal(0, 0.3, n)


def test_chunked_filter_and_peaks_equal_single_chunk(spark):
    samples = _recording(spark, 1, _walk(6000, 50.0, 1), 50.0).unionByName(
        _recording(spark, 2, _walk(900, 20.0, 2), 20.0)
    ).unionByName(_recording(spark, 3, [9.8] * 10, 50.0))
    indexed = sig.indexed_samples(samples)
    rates = sig.sampling_rates_indexed(indexed)
    whole = sig.lowpass(indexed, rates, chunk_rows=1 << 15)
    parts = sig.lowpass(indexed, rates, chunk_rows=700)
    a = {(r.recording_id, r.line_no): r.filtered for r in whole.collect()}
    b = {(r.recording_id, r.line_no): r.filtered for r in parts.collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-9
    assert all(a[(3, i)] == 9.8 for i in range(1, 11))  # short series pass unchanged
    pw = sig.step_peaks_of(whole.where(F.col("filtered").isNotNull()), chunk_rows=1 << 15)
    pp = sig.step_peaks_of(parts.where(F.col("filtered").isNotNull()), chunk_rows=700)
    kw = {(r.recording_id, r.line_no, r.idx): r.height for r in pw.collect()}
    kp = {(r.recording_id, r.line_no, r.idx): r.height for r in pp.collect()}
    assert kw.keys() == kp.keys()
    assert max(abs(kw[k] - kp[k]) for k in kw) < 1e-9
    walk_peaks = pw.where(F.col("recording_id") == 1).count()
    assert 200 <= walk_peaks <= 230  # 120 s at 1.8 Hz


def _peaks_of(spark, values, fs):
    rows = [(1, i, i + 1, i / fs, fs, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "recording_id long, idx long, line_no long, time_s double, fs double, filtered double"
    )
    return sorted(r.idx for r in sig.step_peaks_of(df).collect())


def test_peak_rules(spark):
    assert _peaks_of(spark, [0, 2, 2, 2, 2, 0], 3.0) == [2]
    assert _peaks_of(spark, [5, 1, 1, 5], 3.0) == []
    assert _peaks_of(spark, [0, 5, 0, 4, 0, 3, 0], 9.0) == [1, 5]
    assert _peaks_of(spark, [0, 1, 0, 1, 0], 3.0) == [1, 3]  # equal heights: both kept at D = 1


def test_gait_metrics_case(spark):
    peaks = spark.createDataFrame(
        [(1, i, i, t, 16.0) for i, t in enumerate([1.0, 1.5, 2.0, 2.5])],
        "recording_id long, line_no long, idx long, time_s double, height double",
    )
    rates = spark.createDataFrame([(1, 100, 50.0), (2, 3, None)], "recording_id long, n_samples long, fs double")
    got = {r.recording_id: r for r in sig.gait_metrics_of(rates, peaks).collect()}
    assert got[1].cadence_hz == pytest.approx(2.0) and got[1].cadence_spm == pytest.approx(120.0)
    assert got[1].step_length_amp == pytest.approx(1.4) and got[1].step_length_weinberg == pytest.approx(1.1)
    assert got[2].n_peaks == 0 and got[2].cadence_hz is None


def test_interval_edges_and_priority(spark):
    samples = spark.createDataFrame(
        [(1, i, t) for i, t in enumerate([0.0, 13.4, 72.0, 83.0, 90.0])],
        "recording_id long, line_no long, time_s double",
    )
    intervals = spark.createDataFrame(
        [
            (1, 1, 0.0, 13.4, "standing", 0),
            (2, 1, 13.4, 72.0, "walking", 0),
            (3, 1, 72.0, 83.0, "standing", 0),
            (3, 1, 72.0, 83.0, "standing", 0),  # a repeated annotation
            (4, 1, 85.0, None, "running", 0),
            (5, 1, 85.0, 95.0, "walking", 1),
            (6, 1, 50.0, 40.0, "running", 9),  # ends before it starts: covers nothing
        ],
        "interval_id long, recording_id long, start_s double, end_s double, label string, priority int",
    )
    got = {r.line_no: r.activity for r in act.label_samples_of(samples, intervals).collect()}
    assert got == {0: "standing", 1: "walking", 2: "standing", 3: "unknown", 4: "walking"}


def _windows(spark, values, labels, fs):
    rows = [
        (1, i, float(i), float(v), float(v), float(v), float(v), float(v), lab)
        for i, (v, lab) in enumerate(zip(values, labels))
    ]
    labelled = spark.createDataFrame(
        rows,
        "recording_id long, line_no long, time_s double, acc_x double, acc_y double, acc_z double, "
        "magnitude double, filtered double, activity string",
    )
    rates = spark.createDataFrame([(1, fs)], "recording_id long, fs double")
    return act.window_stats(act.window_rows(labelled, rates)).orderBy("window_start").collect()


def test_window_case(spark):
    out = _windows(spark, range(11), ["walking"] * 11, 5.5)
    assert [r.window_start for r in out] == [0, 2, 4]
    assert (out[0].x_mean, out[0].x_min, out[0].x_max, out[0].x_var) == (2.0, 0.0, 4.0, 2.5)
    assert out[0].f_std == pytest.approx(math.sqrt(2.5))


def test_window_label_tie(spark):
    out = _windows(spark, [1, 2, 3], ["walking", "standing", "walking"], 2.5)
    assert [(r.window_start, r.label) for r in out] == [(0, "standing")]


def test_classification_report_case(spark):
    df = spark.createDataFrame(
        list(zip(list("sssww"), list("sswww"))), "label string, predicted string"
    )
    got = {r["class"]: r for r in act.classification_report_of(df).collect()}
    assert got["s"].precision == 1.0 and got["s"].recall == pytest.approx(2 / 3)
    assert got["w"].precision == pytest.approx(2 / 3) and got["w"].recall == 1.0
    assert got["s"].f1 == pytest.approx(0.8) and got["w"].f1 == pytest.approx(0.8)
    assert got["weighted avg"].support == 5 and got["macro avg"].f1 == pytest.approx(0.8)


def _peaks_chunked(spark, values, fs, chunk_rows):
    rows = [(1, i, i + 1, i / fs, fs, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "recording_id long, idx long, line_no long, time_s double, fs double, filtered double"
    )
    return sorted(r.idx for r in sig.step_peaks_of(df, chunk_rows=chunk_rows).collect())


def test_long_plateaus_across_chunks(spark):
    series = [0] * 10 + [1, 2, 3] + [5] * 3000 + [3, 2, 1] + [0] * 10 + [4] + [0] * 5
    for size in (700, 1 << 15):
        assert _peaks_chunked(spark, series, 3.0, size) == [(13 + 3012) // 2]
    to_end = [0, 1] + [5] * 2000
    assert _peaks_chunked(spark, to_end, 3.0, 300) == []
    higher_right = [0] * 5 + [5] * 1500 + [6] + [0] * 5
    assert _peaks_chunked(spark, higher_right, 3.0, 400) == [1505]


def test_labels_with_stray_times_and_open_intervals(spark):
    from tessera.operators.activity import label_samples_of

    times = [0.5, 59.0, 61.0, 1.7e12, 1e17, -5.0]
    samples = spark.createDataFrame([(1, i, t) for i, t in enumerate(times)], "recording_id long, line_no long, time_s double")
    intervals = spark.createDataFrame(
        [(1, 1, 60.0, None, "walking", 1), (2, 1, 0.0, 60.0, "standing", 1)],
        "interval_id long, recording_id long, start_s double, end_s double, label string, priority int",
    )
    found = {r.line_no: r.activity for r in label_samples_of(samples, intervals).collect()}
    assert found == {0: "standing", 1: "standing", 2: "walking", 3: "walking", 4: "walking", 5: "unknown"}


def test_a_long_recording_is_dealt_by_chunk(spark):
    """Without broadcast joins, samples are shuffled by chunk below the filter."""
    from tessera.operators import signal as sig

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        samples = spark.range(10).selectExpr(
            "1L AS recording_id", "id AS line_no", "id AS idx", "id / 50 AS time_s", "0D AS acc_x", "0D AS acc_y",
            "0D AS acc_z", "1D AS magnitude",
        )
        plan = sig.lowpass(samples, sig.sampling_rates_indexed(samples))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    after = plan[plan.index("FlatMapCoGroupsInPandas") :]
    assert "chunk" in after[after.index("Exchange hashpartitioning") :].split("\n")[0]


def test_chunks_much_shorter_than_the_response(spark):
    """At 2 kHz the filter remembers about 7,000 samples; states stand in for them."""
    samples = _recording(spark, 1, _walk(5000, 2000.0, 4), 2000.0)
    samples = samples.withColumn("idx", F.col("line_no") - 1).withColumn("note", F.lit("kept"))
    rates = spark.createDataFrame([(1, 5000, 2000.0)], "recording_id long, n_samples long, fs double")
    whole = Lowpass(4, 2.0, 2000.0).zero_phase(np.array([r.magnitude for r in samples.orderBy("idx").collect()]))
    found = sig.lowpass(samples, rates, chunk_rows=90).orderBy("idx").collect()
    assert len(found) == 5000 and {r.note for r in found} == {"kept"}
    assert np.allclose([r.filtered for r in found], whole, atol=1e-9, rtol=0)


def greedy_peaks(rows: list[tuple[int, float]], distance: int) -> list[int]:
    kept: list[int] = []
    for i, _ in sorted(rows, key=lambda r: (-r[1], -r[0])):
        if all(abs(i - k) >= distance for k in kept):
            kept.append(i)
    return sorted(kept)


@pytest.mark.parametrize("shape", ["random", "rising", "falling", "ties"])
def test_one_endless_cluster_is_thinned_over_many_chunks(spark, shape):
    """No candidate is a minimum distance away from the next, so every decision hangs on others."""
    draw = np.random.default_rng(11)
    places = np.cumsum(draw.integers(1, 5, 4000)).tolist()
    heights = {
        "random": draw.normal(size=4000),
        "rising": np.arange(4000.0),
        "falling": -np.arange(4000.0),
        "ties": draw.integers(0, 3, 4000).astype(float),
    }[shape].tolist()
    rows = [(1, i, h, 6) for i, h in zip(places, heights, strict=True)]
    candidates = spark.createDataFrame(rows, "recording_id long, idx long, height double, distance long")
    found = sorted(r.idx for r in sig.thinned(candidates, 2500).collect())
    assert found == greedy_peaks([r[1:3] for r in rows], 6)


def test_samples_are_sorted_in_the_shuffle_that_drops_copies(spark):
    samples = _recording(spark, 1, range(40), 50.0)
    twice = samples.unionAll(samples)
    indexed = sig.indexed_samples(twice, repeated=True)
    assert sorted((r.line_no, r.idx) for r in indexed.collect()) == [(i + 1, i) for i in range(40)]
    # The samples are read back from where they were stored, and moved no more.
    assert "Exchange hashpartitioning" not in indexed._jdf.queryExecution().executedPlan().toString()


def test_samples_are_prepared_without_their_axes(spark):
    """Filtering and peaks need none, so none are sorted and stored."""
    raw = spark.createDataFrame(
        [(1, i, str(i / 50), "0", "3", "4", None) for i in range(3)],
        "recording_id long, line_no long, time_s string, acc_x string, acc_y string, acc_z string, extra string",
    )
    samples = prepare_lines(raw).samples
    assert set(samples.columns) == {"recording_id", "line_no", "time_s", "magnitude", "idx"}
    assert [r.magnitude for r in samples.collect()] == [5.0] * 3


def test_filtered_samples_are_neither_stored_nor_moved_to_find_peaks(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(sig, "stored", lambda df, label, store=sig.stored: kept.append(df.columns) or store(df, label))
    series = [0.0, 1.0, 3.0, 3.0, 3.0, 1.0, 0.0, 2.0, 0.0]
    rows = [(r, i, i + 1, i / 3, 3.0, v) for r in (1, 2) for i, v in enumerate(series)]
    filtered = spark.createDataFrame(
        rows, "recording_id long, idx long, line_no long, time_s double, fs double, filtered double"
    )
    expected = [(r, i, i + 1, h) for r in (1, 2) for i, h in ((3, 3.0), (7, 2.0))]
    # In order, and with every row beside ones of other places.
    for dealt in (filtered, filtered.repartition(5, "idx")):
        found = sig.step_peaks_of(dealt, chunk_rows=4)
        assert sorted((p.recording_id, p.idx, p.line_no, p.height) for p in found.collect()) == expected
    assert kept and not any("filtered" in columns for columns in kept)


def test_the_magnitude_is_taken_from_the_axes(spark):
    samples = _recording(spark, 1, _walk(400, 50.0, 3), 50.0).withColumn("idx", F.col("line_no") - 1)
    samples = samples.withColumn("acc_x", F.lit(1.5)).withColumn("magnitude", F.sqrt(F.lit(2.25) + F.col("acc_z") * F.col("acc_z")))
    rates = spark.createDataFrame([(1, 400, 50.0)], "recording_id long, n_samples long, fs double")
    given, taken = (
        [r.filtered for r in sig.lowpass(rows, rates, chunk_rows=90).orderBy("idx").collect()]
        for rows in (samples, samples.drop("magnitude"))
    )
    assert given == taken


def test_windows_of_samples_counted_while_filtered(spark):
    """Samples counted by the filter get the windows that numbering them afterwards gives, and don't move again."""
    samples = _recording(spark, 1, _walk(400, 10.0, 5), 10.0).withColumn("idx", F.col("line_no") - 1)
    samples = samples.withColumn("activity", F.expr("CASE WHEN idx % 7 = 3 THEN 'unknown' WHEN idx < 150 THEN 'walking' ELSE 'running' END"))
    rates = spark.createDataFrame([(1, 400, 10.0)], "recording_id long, n_samples long, fs double")
    counted = sig.lowpass(samples, rates, chunk_rows=90, counted=F.col("activity") != "unknown").localCheckpoint()
    rows = act.window_rows(counted, rates)
    key = ["window_start", "line_no"]
    found = [tuple(r) for r in rows.select(*key).orderBy(*key).collect()]
    after = act.window_rows(counted.drop("nth", "chunk"), rates)
    assert found and found == [tuple(r) for r in after.select(*key).orderBy(*key).collect()]
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_forest_learns_from_few_parts(spark, monkeypatch):
    """Each part sends the statistics of all tree nodes, so their number must not grow with the windows."""
    windows = spark.range(400).select(
        F.when(F.col("id") % 2 == 0, "walking").otherwise("running").alias("label"),
        *((F.col("id") % 2).cast("double").alias(c) for c in act.FEATURE_COLUMNS),
    )
    parts, fit = [], act.RandomForestClassifier._fit
    monkeypatch.setattr(
        act.RandomForestClassifier, "_fit", lambda forest, data: parts.append(data.rdd.getNumPartitions()) or fit(forest, data)
    )
    act.fit_forest(windows.repartition(150), num_trees=2)
    assert parts and max(parts) <= spark.sparkContext.defaultParallelism
