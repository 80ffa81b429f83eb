"""Incremental jobs on files landed here in waves, compared with the batch result.

The sample lines are made up for the test (a synthetic walking signal)."""

from __future__ import annotations

import numpy as np

from tessera.streaming import accel_lines, csv_files


def _lines(spark, rid, n, fs, seed):
    rng = np.random.default_rng(seed)
    t = np.arange(n) / fs
    z = 9.81 + 3 * np.sin(2 * np.pi * 1.8 * t) + rng.normal(0, 0.3, n)
    rows = [(rid, i + 1, f"{t[i]:.4f}", "0.1", "-0.2", f"{z[i]:.4f}", None) for i in range(n)]
    rows.append((rid, n + 1, "abc", "1", "1", "1", None))  # a rejected line
    return spark.createDataFrame(
        rows,
        "recording_id long, line_no long, time_s string, acc_x string, acc_y string, acc_z string, extra string",
    )


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_gait_stream_starts_with_a_file_without_a_usable_line(spark, tmp_path):
    good = _lines(spark, 1, 1500, 50.0, 1)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    good.where("time_s = 'abc'").write.parquet(f"{landing}/wave-1")
    assert accel_lines.run(spark, f"{landing}/*", state).count() == 0
    good.write.parquet(f"{landing}/wave-2")
    found = accel_lines.run(spark, f"{landing}/*", state, files_per_batch=100)
    assert _rows(found) == _rows(accel_lines.gait_from_lines(good).select(*found.columns))


def test_many_small_files_are_one_batch(spark, tmp_path):
    landing, state = tmp_path / "landing", tmp_path / "state"
    landing.mkdir()
    for n in range(12):
        (landing / f"f{n}.csv").write_text(f"a,b,c,d,e\n{n},1,2,3,4\n")
    assert csv_files.run(spark, str(landing), str(state)).count() == 12
    assert [p.name for p in (state / "table").glob("batch=*")] == ["batch=0"]
