"""Per-recording signal analysis at any recording length: sampling rate, zero-phase
low-pass filtering, step-peak detection and gait metrics.

Recordings can be very long (one may hold a large share of all samples), so
nothing here groups a whole recording into one task.  Samples get a dense
position ``idx`` per recording (see :mod:`tessera.operators.ordering`) and are
cut into chunks of ``CHUNK_ROWS`` positions, whose results equal those of the
whole series:

* filtering hands the filter's state, a few numbers, from chunk to chunk, so no
  sample is copied at any sampling rate;
* peak candidates are found where the filtered samples lie, without moving them:
  runs strictly inside a stretch of samples are tested there, and runs touching
  its ends are joined with their continuations in the neighbouring stretches on a
  small table of run pieces before they are tested;
* peak thinning goes from the highest peak down, but only peaks within the
  minimum distance of one another interact.  A chunk settles all peaks that do
  not hang on ones out of its sight, and repeats this with what its neighbours
  have settled until no peak is left open.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.filters import Lowpass
from tessera.operators.ordering import dense_index_within
from tessera.operators.tables import magnitude
from tessera.session import checkpointed, handy, stored

CHUNK_ROWS = 1 << 15
FILTER_ORDER = 4
#: Recordings of no more samples are too short to filter.
SHORT = 3 * (FILTER_ORDER + 1)
CUTOFF_HZ = 2.0
AXES = ["acc_x", "acc_y", "acc_z"]


# --- sampling rate ----------------------------------------------------------------


def sampling_rates(samples: DataFrame) -> DataFrame:
    """Per recording: sample count, first and last time by line_no, and the rate
    1 / (t1 - t0) of the first two samples rounded to 6 decimals (NULL with one
    sample or a non-positive step)."""
    ends = samples.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min(F.struct("line_no", "time_s")).alias("_first"),
        F.max(F.struct("line_no", "time_s")).alias("_last"),
    )
    second = (
        samples.join(ends.select("recording_id", F.col("_first.line_no").alias("_l0")), "recording_id")
        .where(F.col("line_no") > F.col("_l0"))
        .groupBy("recording_id")
        .agg(F.min(F.struct("line_no", "time_s")).alias("_second"))
    )
    step = F.col("_second.time_s") - F.col("_first.time_s")
    return ends.join(second, "recording_id", "left").select(
        "recording_id",
        "n_samples",
        F.col("_first.time_s").alias("first_time_s"),
        F.col("_last.time_s").alias("last_time_s"),
        F.when(step > 0, F.round(F.lit(1.0) / step, 6)).alias("fs"),
    )


def sampling_rates_indexed(indexed: DataFrame) -> DataFrame:
    """:func:`sampling_rates` for samples that already carry their dense ``idx``:
    one aggregation, no join."""
    agg = indexed.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max_by("time_s", "idx").alias("last_time_s"),
        F.max(F.when(F.col("idx") == 0, F.col("time_s"))).alias("first_time_s"),
        F.max(F.when(F.col("idx") == 1, F.col("time_s"))).alias("_t1"),
    )
    step = F.col("_t1") - F.col("first_time_s")
    return agg.select(
        "recording_id",
        "n_samples",
        "first_time_s",
        "last_time_s",
        F.when(step > 0, F.round(F.lit(1.0) / step, 6)).alias("fs"),
    )


# --- low-pass filter ---------------------------------------------------------------


@functools.lru_cache(maxsize=64)
def _filter(fs: float) -> Lowpass:
    return Lowpass(FILTER_ORDER, CUTOFF_HZ, fs)


_ENDS = "recording_id long, chunk long, fs double, size long, first double, last double, forward array<double>, backward array<double>"
_STATES = "recording_id long, chunk long, before array<double>, after array<double>"


def _numbers(state: np.ndarray) -> np.ndarray:
    """A state as an array of doubles, real and imaginary parts by turns."""
    return state.astype(np.complex128).view(np.float64)


def _chunk_ends(pdf: pd.DataFrame) -> pd.DataFrame:
    """What one chunk on its own passes on to later and to earlier chunks."""
    pdf = pdf.sort_values("idx")
    first = pdf.iloc[0]
    lowpass = _filter(first["fs"])
    x = lowpass.extended(
        pdf["magnitude"].to_numpy(), first["idx"] == 0, pdf["idx"].iat[-1] == first["n_samples"] - 1
    )
    y = lowpass.run(x)
    forward, backward = lowpass.state_after(x), lowpass.state_after(y[::-1])
    ends = (int(first["recording_id"]), int(first["chunk"]), first["fs"], len(x), x[0], y[-1])
    return pd.DataFrame([(*ends, _numbers(forward), _numbers(backward))])


def _chunk_states(pdf: pd.DataFrame) -> pd.DataFrame:
    """The states between the chunks of one recording, from one row per chunk.

    The first chunk has none before it and the last none after it.
    """
    pdf = pdf.sort_values("chunk")
    lowpass = _filter(pdf["fs"].iat[0])
    forward, backward = (np.stack(pdf[c]).view(np.complex128) for c in ("forward", "backward"))
    sizes = pdf["size"].tolist()
    before = [lowpass.steady(pdf["first"].iat[0])]
    for size, own in zip(sizes, forward, strict=True):
        before.append(lowpass.carried(before[-1], size) + own)
    after = [lowpass.steady(pdf["last"].iat[-1] + lowpass.echo(before[-2], sizes[-1])[0])]
    for size, own, state in zip(sizes[::-1], backward[::-1], before[-2::-1], strict=True):
        after.append(lowpass.carried(after[-1], size) + own + lowpass.echo(state, size)[1])
    out = pdf[["recording_id", "chunk"]].copy()
    out["before"] = [None, *map(_numbers, before[1:-1])]
    out["after"] = [*map(_numbers, after[-2:0:-1]), None]
    return out


def _magnitude_of(pdf: pd.DataFrame) -> np.ndarray:
    """The magnitude, from the axes where it is not given."""
    if "magnitude" in pdf:
        return pdf["magnitude"].to_numpy()
    x, y, z = (pdf[c].to_numpy() for c in AXES)
    return np.sqrt(x * x + y * y + z * z)


def _filter_chunk(pdf: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """Filter one chunk; recordings of a single one have no ``states``, and short ones stay as they are."""
    if pdf.empty:
        return pdf.assign(filtered=0.0)
    if pdf["n_samples"].iat[0] <= SHORT:
        return pdf.assign(filtered=_magnitude_of(pdf))
    pdf = pdf.sort_values("idx")
    before, after = (
        None if states.empty or states[c].iat[0] is None else np.array(states[c].iat[0]).view(np.complex128)
        for c in ("before", "after")
    )
    filtered = _filter(pdf["fs"].iat[0]).zero_phase(_magnitude_of(pdf), before, after)
    return pdf.assign(filtered=filtered)


def _by_chunk(rows: DataFrame) -> DataFrame:
    """Deal rows by (recording, chunk).

    Without this, grouping by chunk would take over the partitioning of a join on
    the recording alone, and a long recording would stay in one task.
    """
    return rows.repartition("recording_id", "chunk")


def indexed_samples(samples: DataFrame, repeated: bool = False) -> DataFrame:
    """Samples with a dense 0-based ``idx`` per recording in line_no order.

    With ``repeated``, samples can have copies, which count once.
    """
    return dense_index_within(samples, ["recording_id"], ["line_no"], name="idx", repeated=repeated)


def lowpass(
    samples: DataFrame, rates: DataFrame, chunk_rows: int = CHUNK_ROWS, counted: Column | None = None
) -> DataFrame:
    """Add ``filtered``: zero-phase 4th-order Butterworth low-pass (2 Hz) of the magnitude.

    ``samples`` are clean samples with ``idx``, and all their columns are kept;
    ``rates`` comes from :func:`sampling_rates` and adds ``fs`` and ``n_samples``.
    Recordings of 15 samples or fewer pass unchanged; recordings without a rate
    above 4 Hz get NULL.  Samples without a ``magnitude`` have the three axes, which
    are less to move than four columns.  Chunks hold ``chunk_rows`` samples, the last one of a
    recording up to twice as many.

    With ``counted``, a condition, filtered samples also have their ``chunk`` and, as
    ``nth``, how many samples up to them in the chunk meet it.  They are counted
    where they are filtered, so that numbering them later moves no sample again.
    """
    rows = samples.join(rates.select("recording_id", "n_samples", "fs"), "recording_id")
    has_rate = F.coalesce(F.col("fs") > 2 * CUTOFF_HZ, F.lit(False))
    value = F.col("magnitude") if "magnitude" in samples.columns else magnitude(*AXES)
    unrated = rows.where(~has_rate).withColumn("filtered", F.lit(None).cast("double"))
    size = max(chunk_rows, SHORT + 1)
    last = F.greatest(F.lit(0), F.floor(F.col("n_samples") / size) - 1)
    chunk = F.least(F.floor(F.col("idx") / size), last).cast("long")
    chunked = rows.where(has_rate).withColumn("chunk", chunk)
    long_ones = chunked.where(F.col("n_samples") >= 2 * size)
    ends = _by_chunk(long_ones.select("recording_id", "chunk", "idx", value.alias("magnitude"), "fs", "n_samples"))
    states = (
        ends.groupBy("recording_id", "chunk")
        .applyInPandas(_chunk_ends, _ENDS)
        .groupBy("recording_id")
        .applyInPandas(_chunk_states, _STATES)
    )
    dealt = _by_chunk(chunked)
    if counted is not None:
        so_far = Window.partitionBy("recording_id", "chunk").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
        dealt = dealt.withColumn("nth", F.count_if(counted).over(so_far))
    filtered = (
        dealt.groupBy("recording_id", "chunk")
        .cogroup(states.groupBy("recording_id", "chunk"))
        .applyInPandas(_filter_chunk, T.StructType([*dealt.schema.fields, T.StructField("filtered", T.DoubleType())]))
    )
    if counted is None:
        return unrated.unionByName(filtered.drop("chunk"))
    return unrated.unionByName(filtered, allowMissingColumns=True)


# --- step peaks ---------------------------------------------------------------------

_RUNS = (
    "recording_id long, start long, end long, value double, left_value double, right_value double, "
    "whole boolean, line_no long, time_s double, fs double, samples long, total double"
)


def _runs(batches: Iterator[pd.DataFrame], chunk_rows: int) -> Iterator[pd.DataFrame]:
    """Runs of equal values that are, or may be, higher than both neighbouring runs.

    Each batch is cut into stretches of successive samples.  Runs strictly inside a
    stretch are ``whole``; only the peaks among them come out, placed at the middle
    sample.  The first and the last run of a stretch may go on in another one and
    always come out, without the neighbouring values that lie there.  The first one
    also has the number and the sum of the stretch's ``samples``.
    """
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.sort_values(["recording_id", "idx"])
        recording, idx, x = (pdf[c].to_numpy() for c in ("recording_id", "idx", "filtered"))
        chunk = idx // chunk_rows
        breaks = np.r_[True, (recording[1:] != recording[:-1]) | (idx[1:] != idx[:-1] + 1) | (chunk[1:] != chunk[:-1])]
        starts = np.flatnonzero(breaks | np.r_[True, x[1:] != x[:-1]])
        ends = np.r_[starts[1:], len(x)] - 1
        first, last = breaks[starts], np.r_[breaks[starts[1:]], True]
        value = x[starts]
        left = np.where(first, np.nan, np.r_[np.nan, value[:-1]])
        right = np.where(last, np.nan, np.r_[value[1:], np.nan])
        whole = ~first & ~last
        middle = np.where(whole, (starts + ends) // 2, starts)
        samples, total = np.zeros(len(starts), dtype="int64"), np.zeros(len(starts))
        stretches = np.flatnonzero(breaks)
        samples[first] = np.diff(np.r_[stretches, len(x)])
        total[first] = np.add.reduceat(x, stretches)
        runs = pd.DataFrame(
            {
                "recording_id": recording[starts],
                "start": np.where(whole, idx[middle], idx[starts]),
                "end": np.where(whole, idx[middle], idx[ends]),
                "value": value,
                "left_value": left,
                "right_value": right,
                "whole": whole,
                "line_no": pdf["line_no"].to_numpy()[middle],
                "time_s": pdf["time_s"].to_numpy()[middle],
                "fs": pdf["fs"].to_numpy()[starts],
                "samples": samples,
                "total": total,
            }
        )
        yield runs[~whole | ((value > left) & (value > right))]


#: What thinning has decided about a candidate.
_OPEN, _DROPPED, _KEPT = -1, 0, 1
#: Minimum distances that a chunk of candidates sees beyond its own ends.
SIGHT = 32


def _settle_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Decide the chunk's own candidates as far as those in sight allow.

    From the highest down, a candidate is dropped if a kept one is nearer than the
    minimum distance, and kept if none of the higher ones that near can be.
    """
    pdf = pdf.sort_values("idx", ignore_index=True)
    idx, state = pdf["idx"].tolist(), pdf["state"].tolist()
    distance = int(pdf["distance"].iat[0])
    size, chunk = int(pdf["span"].iat[0]), int(pdf["chunk"].iat[0])
    start, end = chunk * size - SIGHT * distance, (chunk + 1) * size + SIGHT * distance
    order = np.lexsort((-pdf["idx"], -pdf["height"]))
    rank = np.argsort(order).tolist()
    for at in order.tolist():
        if state[at] != _OPEN:
            continue
        first = bisect.bisect_right(idx, idx[at] - distance)
        higher = {state[i] for i in range(first, bisect.bisect_left(idx, idx[at] + distance)) if rank[i] < rank[at]}
        sees_all = (start <= 0 or idx[at] - distance >= start) and idx[at] + distance <= end
        if _KEPT in higher:
            state[at] = _DROPPED
        elif _OPEN not in higher and sees_all:
            state[at] = _KEPT
    return pdf.assign(state=state)[pdf["idx"] // size == chunk].drop(columns="chunk")


def thinned(candidates: DataFrame, chunk_rows: int) -> DataFrame:
    """The candidates kept when the highest are chosen first, none nearer than its ``distance`` to another.

    ``candidates``: recording_id, idx, height, distance (+ any columns, kept).
    Equal heights: the later one first.
    """
    span = F.greatest(F.lit(chunk_rows), 2 * SIGHT * F.col("distance")).cast("long")
    rows = candidates.withColumns({"span": span, "state": F.lit(_OPEN)})
    sight = SIGHT * F.col("distance")
    chunks = F.sequence(
        F.greatest(F.lit(0), F.floor((F.col("idx") - sight) / F.col("span"))), F.floor((F.col("idx") + sight) / F.col("span"))
    )
    while True:
        seen = rows.withColumn("chunk", F.explode(chunks))
        rows = checkpointed(_by_chunk(seen).groupBy("recording_id", "chunk").applyInPandas(_settle_chunk, rows.schema))
        if rows.where(F.col("state") == _OPEN).isEmpty():
            return rows.where(F.col("state") == _KEPT).select(candidates.columns)


def peak_distance(fs_col: str = "fs"):
    """Minimum spacing of kept peaks in samples: ceil(fs / 3), at least 1."""
    return F.greatest(F.lit(1), F.ceil(F.col(fs_col) / F.lit(3.0))).cast("long")


def _stitched_runs(pieces: DataFrame) -> DataFrame:
    """Join run pieces of neighbouring stretches into whole runs.

    There are at most two pieces per stretch, so the per-recording window here runs
    over a table thousands of times smaller than the samples."""
    order = Window.partitionBy("recording_id").orderBy("start")
    joins_previous = (F.lag("end").over(order) + 1 == F.col("start")) & (
        F.lag("value").over(order) == F.col("value")
    )
    numbered = pieces.select(
        *("recording_id", "start", "end", "value"),
        F.coalesce("left_value", F.lag("value").over(order)).alias("left_value"),
        F.coalesce("right_value", F.lead("value").over(order)).alias("right_value"),
        F.when(F.coalesce(joins_previous, F.lit(False)), 0).otherwise(1).alias("_new"),
    ).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("recording_id", "_run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.first("value").alias("value"),
        F.min_by("left_value", "start").alias("left_value"),
        F.max_by("right_value", "end").alias("right_value"),
    )


def step_peaks_of(filtered: DataFrame, chunk_rows: int = CHUNK_ROWS, places: DataFrame | None = None) -> DataFrame:
    """Kept step peaks of every recording's filtered magnitude.

    ``filtered`` holds rows with ``recording_id, line_no, idx, time_s, fs,
    filtered`` (``filtered`` not NULL; ``idx`` dense per recording).  Any order of
    rows is right, but successive samples should mostly lie together, as
    :func:`lowpass` leaves them.  Peaks are local maxima (flat runs placed at their
    middle, runs touching a series end excluded) at or above the recording's mean,
    thinned greedily from the highest so that no two kept peaks are closer than
    ceil(fs / 3) samples.  Flat runs of any length are exact: runs that cross the
    ends of stretches are joined from their pieces before they are tested.

    The middle of such a run is looked up in ``places``, the samples with
    ``recording_id, idx, line_no, time_s``, so that nothing is filtered twice.
    """
    places = filtered if places is None else places
    columns = filtered.select("recording_id", "idx", "line_no", "time_s", "fs", "filtered")
    found = stored(columns.mapInPandas(functools.partial(_runs, chunk_rows=chunk_rows), _RUNS), "runs")
    pieces = found.where(~F.col("whole"))
    stats = pieces.groupBy("recording_id").agg(
        (F.sum("total") / F.sum("samples")).alias("mean_filtered"),
        F.sum("samples").alias("n_series"),
        F.first("fs").alias("fs"),
    )
    stats = handy(stored(stats.withColumn("distance", peak_distance()).drop("fs"), "series"))
    high = F.col("value") >= F.col("mean_filtered")
    local = found.where("whole").join(stats, "recording_id").where(high).select(
        "recording_id", F.col("start").alias("idx"), "line_no", "time_s", F.col("value").alias("height"), "distance"
    )
    joined = _stitched_runs(pieces).join(stats, "recording_id").where(
        (F.col("start") > 0)
        & (F.col("end") < F.col("n_series") - 1)
        & (F.col("left_value") < F.col("value"))
        & (F.col("right_value") < F.col("value"))
        & high
    )
    # Few, and stored, so that the planner sends them to the samples and not the other way round.
    crossing = handy(stored(
        joined.select(
            "recording_id",
            F.floor((F.col("start") + F.col("end")) / 2).cast("long").alias("idx"),
            F.col("value").alias("height"),
            "distance",
        ),
        "crossing-runs",
    ))
    located = crossing.join(places.select("recording_id", "idx", "line_no", "time_s"), ["recording_id", "idx"])
    kept = thinned(local.unionByName(located), chunk_rows)
    return kept.select("recording_id", "line_no", "idx", "time_s", "height")


# --- gait metrics ---------------------------------------------------------------------

STEP_AMPLITUDE_COEF = 0.35
WEINBERG_COEF = 0.55


def gait_metrics_of(rates: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per recording: rate, peak count and times, cadence and two step-length estimates."""
    per = peaks.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_peaks"),
        F.min_by("time_s", "idx").alias("first_peak_s"),
        F.max_by("time_s", "idx").alias("last_peak_s"),
        F.avg("height").alias("mean_peak_height"),
    )
    out = rates.select("recording_id", "n_samples", "fs").join(per, "recording_id", "left")
    duration = F.col("last_peak_s") - F.col("first_peak_s")
    cadence = F.when(duration > 0, (F.col("n_peaks") - 1) / duration)
    return (
        out.withColumn("n_peaks", F.coalesce(F.col("n_peaks"), F.lit(0)).cast("long"))
        .withColumn("cadence_hz", cadence)
        .withColumn("cadence_spm", F.col("cadence_hz") * 60)
        .withColumn(
            "step_length_amp",
            F.when(F.col("cadence_hz").isNotNull(), STEP_AMPLITUDE_COEF * F.sqrt("mean_peak_height")),
        )
        .withColumn(
            "step_length_weinberg",
            F.when(
                F.col("cadence_hz").isNotNull(),
                WEINBERG_COEF * F.pow(F.col("mean_peak_height"), F.lit(0.25)),
            ),
        )
        .select(
            "recording_id",
            "n_samples",
            "fs",
            "n_peaks",
            "first_peak_s",
            "last_peak_s",
            "cadence_hz",
            "cadence_spm",
            "mean_peak_height",
            "step_length_amp",
            "step_length_weinberg",
        )
    )

