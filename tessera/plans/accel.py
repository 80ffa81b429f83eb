"""Jobs over raw accelerometer lines (``accel_samples``), recording registrations
(``recordings``) and activity annotations (``activity_intervals``).

The pipeline runs a gait analysis for every recording at once:
clean the lines, take the sampling rate from the first two samples, low-pass
filter the acceleration magnitude, find step peaks, derive cadence and step
length, label samples with annotated activities, build one-second windows and
train a forest classifier of activity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date
from tessera.operators import activity as act
from tessera.operators import signal as sig
from tessera.session import checkpointed, fresh_dir, handy, read_table, stored
from tessera.sources import accel as src
from tessera.sources.recording_files import recording_lines

GAP_FACTOR = 1.5


@dataclass
class Prepared:
    """Clean samples with positions, per-recording rates and filtered samples."""

    samples: DataFrame
    rates: DataFrame
    filtered: DataFrame


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accel_samples")


def _numbered(raw: DataFrame, *without: str) -> tuple[DataFrame, DataFrame]:
    """Clean samples of raw lines with positions, and the rates of their recordings."""
    indexed = sig.indexed_samples(src.repeated_samples(raw).drop(*without), repeated=True)
    return indexed, handy(stored(sig.sampling_rates_indexed(indexed), "rates"))


def prepare_lines(raw: DataFrame) -> Prepared:
    """Clean, number and filter raw lines.  The samples have no axes, only the magnitude."""
    indexed, rates = _numbered(raw, *src.AXES[1:])
    return Prepared(indexed, rates, sig.lowpass(indexed, rates))


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare_lines(_raw(spark, data_dir))


def peaks_of(prep: Prepared) -> DataFrame:
    """Step peaks of prepared samples."""
    return sig.step_peaks_of(prep.filtered.where(F.col("filtered").isNotNull()), places=prep.samples)


def _peaks_and_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Step peaks, and the activity at each of them."""
    peaks = peaks_of(prepare(spark, data_dir))
    return peaks, _labels(spark, data_dir, peaks.select("recording_id", "line_no", "time_s"))


def _labels(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return act.label_samples_of(rows, read_table(spark, data_dir, "activity_intervals"))


def prepare_labelled(spark: SparkSession, data_dir: str, times: bool = False) -> Prepared:
    """As :func:`prepare`, but samples have the axes and ``activity``, no magnitude, and ``time_s`` only with ``times``.

    Samples are labelled before they are filtered, so that they are filtered once, and
    the labelled ones are counted for :func:`tessera.operators.activity.window_rows`.
    """
    indexed, rates = _numbered(_raw(spark, data_dir), "magnitude")
    labelled = _labels(spark, data_dir, indexed)
    samples = labelled if times else labelled.drop("time_s")
    return Prepared(labelled, rates, sig.lowpass(samples, rates, counted=F.col("activity") != act.UNKNOWN))


def labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and label of every window of labelled samples."""
    prep = prepare_labelled(spark, data_dir)
    known = prep.filtered.where(F.col("activity") != act.UNKNOWN).drop("line_no", "idx", "fs", "n_samples")
    return act.window_stats(act.window_rows(stored(known, "labelled"), prep.rates))


# --- jobs over a folder of tables -------------------------------------------------


def ingest_samples(raw: DataFrame, output: str) -> DataFrame:
    """Write the clean samples of ``raw`` lines to ``samples`` below ``output``, clustered by
    recording and line, and the other lines with a reason to ``rejected``; return the
    clean samples as written."""
    spark = raw.sparkSession
    classified = stored(src.classify(raw), "classified")
    src.rejected_of(classified).write.mode("overwrite").parquet(f"{output}/rejected")
    clean = src.clean_of(classified)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    (
        clean.repartitionByRange(n, "recording_id", "line_no")
        .sortWithinPartitions("recording_id", "line_no")
        .write.mode("overwrite")
        .parquet(f"{output}/samples")
    )
    return spark.read.parquet(f"{output}/samples").select(*src.SAMPLE_COLUMNS)


def recording_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean typed samples per recording; rejected lines are written aside with a reason."""
    return ingest_samples(_raw(spark, data_dir), output or fresh_dir(spark, "recording_ingest"))


def recording_files_ingest(lines: DataFrame, uploads: DataFrame, output: str | None = None) -> DataFrame:
    """Clean samples of uploaded files with different separators, headers and column counts.

    See :func:`tessera.sources.recording_files.recording_lines` for the input.
    """
    base = output or fresh_dir(lines.sparkSession, "recording_files")
    found = ingest_samples(recording_lines(lines, uploads), base)
    return found.select("recording_id", F.col("line_no").alias("sample_no"), "time_s", "acc_x", "acc_y", "acc_z")


def sampling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: samples, time range and the rate from the first two samples."""
    return sig.sampling_rates(src.clean_samples(_raw(spark, data_dir)))


def lowpass_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-phase low-pass filtered magnitude of every clean sample."""
    prep = prepare(spark, data_dir)
    return prep.filtered.select("recording_id", "line_no", "time_s", "magnitude", "filtered")


def step_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step peaks of every recording's filtered magnitude."""
    return peaks_of(prepare(spark, data_dir))


def gait_metrics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per recording: rate, step peaks, cadence and step lengths; written as a table."""
    prep = prepare(spark, data_dir)
    metrics = sig.gait_metrics_of(prep.rates, peaks_of(prep))
    path = output or fresh_dir(spark, "gait_metrics")
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean sample with the activity of the interval covering it, or 'unknown'."""
    clean = src.clean_samples(_raw(spark, data_dir)).select("recording_id", "line_no", "time_s")
    return _labels(spark, data_dir, stored(clean, "clean"))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples per recording and activity, 'unknown' excluded."""
    return (
        label_samples(spark, data_dir)
        .where(F.col("activity") != act.UNKNOWN)
        .groupBy("recording_id", "activity")
        .agg(F.count(F.lit(1)).alias("samples"))
    )


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of five signals over overlapping one-second windows of labelled samples."""
    return labelled_windows(spark, data_dir).select("recording_id", "window_start", *act.FEATURE_COLUMNS)


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent activity of each window."""
    return labelled_windows(spark, data_dir).select("recording_id", "window_start", "label")


def stratified_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of all labelled windows keeping each label's share."""
    windows = labelled_windows(spark, data_dir).select("recording_id", "window_start", "label")
    return act.split_windows(windows).select("recording_id", "window_start", "label", "split")


def activity_recognition(spark: SparkSession, data_dir: str, num_trees: int = 100) -> DataFrame:
    """Forest classifier of activity on labelled windows; per-class report on held-out windows."""
    split = checkpointed(act.split_windows(stored(labelled_windows(spark, data_dir), "windows")))
    scored = act.forest_classify(split, num_trees=num_trees)
    return act.classification_report_of(scored)


def cadence_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cadence per recording and activity from the step peaks inside that activity."""
    return act.cadence_by_label(*_peaks_and_labels(spark, data_dir))


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: raw rows, repeated and rejected lines, and time gaps between samples."""
    raw = _raw(spark, data_dir)
    counts = raw.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("line_no").alias("distinct_lines")
    )
    clean = sig.indexed_samples(src.clean_samples(raw))
    rates = sig.sampling_rates_indexed(clean)
    nxt = clean.select(
        "recording_id", (F.col("idx") - 1).alias("idx"), F.col("time_s").alias("_next_t")
    )
    steps = clean.select("recording_id", "idx", "time_s").join(nxt, ["recording_id", "idx"])
    per = (
        steps.join(rates.select("recording_id", "fs"), "recording_id")
        .groupBy("recording_id")
        .agg(
            F.count_if(F.col("_next_t") - F.col("time_s") > F.lit(GAP_FACTOR) / F.col("fs")).alias("_gaps")
        )
    )
    return (
        counts.join(rates.select("recording_id", F.col("n_samples").alias("clean_lines"), "fs"), "recording_id", "left")
        .join(per, "recording_id", "left")
        .select(
            "recording_id",
            "raw_rows",
            "distinct_lines",
            (F.col("raw_rows") - F.col("distinct_lines")).alias("repeated_rows"),
            F.coalesce(F.col("clean_lines"), F.lit(0)).cast("long").alias("clean_lines"),
            (F.col("distinct_lines") - F.coalesce(F.col("clean_lines"), F.lit(0))).alias("rejected_lines"),
            F.when(F.col("fs").isNotNull(), F.coalesce(F.col("_gaps"), F.lit(0))).cast("long").alias("gaps"),
        )
    )


def rate_check(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Declared versus measured sampling rate of every registered recording."""
    regs = read_table(spark, data_dir, "recordings").dropDuplicates(["recording_id"])
    rates = sampling_rate(spark, data_dir).select("recording_id", "fs")
    both = F.col("fs").isNotNull() & F.col("nominal_hz").isNotNull()
    off = F.abs(F.col("fs") - F.col("nominal_hz")) > F.lit(tolerance) * F.col("nominal_hz")
    return regs.select("recording_id", "nominal_hz").join(rates, "recording_id", "left").select(
        "recording_id", "nominal_hz", "fs", F.when(both, off).alias("mismatch")
    )


def subject_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps per subject and UTC start day, summing the step peaks of their recordings."""
    regs = read_table(spark, data_dir, "recordings").dropDuplicates(["recording_id"]).select(
        "recording_id", "subject_code", utc_date(F.col("started_at")).alias("day")
    )
    steps = step_peaks(spark, data_dir).groupBy("recording_id").agg(F.count(F.lit(1)).alias("_steps"))
    return (
        regs.join(steps, "recording_id", "left")
        .groupBy("subject_code", "day")
        .agg(
            F.count(F.lit(1)).alias("recordings"),
            F.coalesce(F.sum("_steps"), F.lit(0)).cast("long").alias("steps"),
        )
    )


# --- SQL statements of the same results, for DuckDB over the same tables --------

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CLEAN_SAMPLES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (recording_id, line_no) * FROM accel_samples),
t AS (
  SELECT recording_id, line_no,
         regexp_replace(time_s, '^\\s+|\\s+$', '', 'g') AS t, regexp_replace(acc_x, '^\\s+|\\s+$', '', 'g') AS x,
         regexp_replace(acc_y, '^\\s+|\\s+$', '', 'g') AS y, regexp_replace(acc_z, '^\\s+|\\s+$', '', 'g') AS z,
         extra, regexp_replace(extra, '^\\s+|\\s+$', '', 'g') AS e
  FROM d),
c AS (
  SELECT recording_id, line_no,
         CASE WHEN regexp_full_match(t, '{_NUM}') THEN TRY_CAST(t AS DOUBLE) END AS time_s,
         CASE WHEN regexp_full_match(x, '{_NUM}') THEN TRY_CAST(x AS DOUBLE) END AS acc_x,
         CASE WHEN regexp_full_match(y, '{_NUM}') THEN TRY_CAST(y AS DOUBLE) END AS acc_y,
         CASE WHEN regexp_full_match(z, '{_NUM}') THEN TRY_CAST(z AS DOUBLE) END AS acc_z,
         extra IS NULL OR NOT (e = '' OR e IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None')) AS extra_ok
  FROM t)
SELECT recording_id, line_no, time_s, acc_x, acc_y, acc_z,
       sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS magnitude
FROM c WHERE time_s IS NOT NULL AND acc_x IS NOT NULL AND acc_y IS NOT NULL AND acc_z IS NOT NULL AND extra_ok
"""

RECORDING_INGEST_SQL = CLEAN_SAMPLES_SQL

SAMPLING_RATE_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY line_no) AS rn,
                  row_number() OVER (PARTITION BY recording_id ORDER BY line_no DESC) AS rl
           FROM ({CLEAN_SAMPLES_SQL}))
SELECT recording_id, count(*) AS n_samples,
       max(time_s) FILTER (WHERE rn = 1) AS first_time_s,
       max(time_s) FILTER (WHERE rl = 1) AS last_time_s,
       CASE WHEN max(time_s) FILTER (WHERE rn = 2) - max(time_s) FILTER (WHERE rn = 1) > 0
            THEN round(1.0 / (max(time_s) FILTER (WHERE rn = 2) - max(time_s) FILTER (WHERE rn = 1)), 6)
       END AS fs
FROM s GROUP BY recording_id
"""

LABEL_SAMPLES_SQL = f"""
WITH s AS ({CLEAN_SAMPLES_SQL}),
i AS (SELECT DISTINCT ON (interval_id) * FROM activity_intervals)
SELECT s.recording_id, s.line_no, s.time_s,
       coalesce(arg_max(i.label, (i.priority, i.interval_id)), 'unknown') AS activity
FROM s LEFT JOIN i ON i.recording_id = s.recording_id AND i.start_s <= s.time_s
                   AND (i.end_s IS NULL OR (s.time_s < i.end_s AND i.end_s > i.start_s))
GROUP BY s.recording_id, s.line_no, s.time_s
"""

ACTIVITY_COUNTS_SQL = f"""
SELECT recording_id, activity, count(*) AS samples FROM ({LABEL_SAMPLES_SQL})
WHERE activity <> 'unknown' GROUP BY recording_id, activity
"""

RECORDING_QUALITY_SQL = f"""
WITH r AS (SELECT recording_id, count(*) AS raw_rows, count(DISTINCT line_no) AS distinct_lines
           FROM accel_samples GROUP BY recording_id),
s AS ({CLEAN_SAMPLES_SQL}),
f AS ({SAMPLING_RATE_SQL}),
g AS (SELECT recording_id, time_s, lead(time_s) OVER (PARTITION BY recording_id ORDER BY line_no) AS nt
      FROM s),
gc AS (SELECT g.recording_id, count(*) FILTER (WHERE g.nt - g.time_s > 1.5 / f.fs) AS gaps
       FROM g JOIN f USING (recording_id) GROUP BY g.recording_id)
SELECT r.recording_id, raw_rows, distinct_lines, raw_rows - distinct_lines AS repeated_rows,
       coalesce(f.n_samples, 0) AS clean_lines, distinct_lines - coalesce(f.n_samples, 0) AS rejected_lines,
       CASE WHEN f.fs IS NOT NULL THEN coalesce(gc.gaps, 0) END AS gaps
FROM r LEFT JOIN f USING (recording_id) LEFT JOIN gc USING (recording_id)
"""

RATE_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT ON (recording_id) recording_id, nominal_hz FROM recordings),
f AS ({SAMPLING_RATE_SQL})
SELECT r.recording_id, r.nominal_hz, f.fs,
       CASE WHEN f.fs IS NOT NULL AND r.nominal_hz IS NOT NULL
            THEN abs(f.fs - r.nominal_hz) > 0.05 * r.nominal_hz END AS mismatch
FROM r LEFT JOIN f USING (recording_id)
"""

WINDOW_LABELS_SQL = f"""
WITH f AS ({SAMPLING_RATE_SQL}),
l AS (SELECT l.*, f.fs FROM ({LABEL_SAMPLES_SQL}) l JOIN f USING (recording_id)
      WHERE l.activity <> 'unknown' AND f.fs IS NOT NULL AND f.fs > 4),
p AS (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY line_no) - 1 AS pos,
             count(*) OVER (PARTITION BY recording_id) AS n,
             CAST(floor(fs) AS BIGINT) AS w, CAST(floor(fs) AS BIGINT) // 2 AS step FROM l),
w AS (SELECT DISTINCT recording_id, n, w, step FROM p WHERE step >= 1 AND n - w > 0),
ws AS (SELECT recording_id, w, unnest(range(0, n - w, step)) AS window_start FROM w),
c AS (SELECT ws.recording_id, ws.window_start, p.activity, count(*) AS k
      FROM ws JOIN p ON p.recording_id = ws.recording_id
                     AND p.pos BETWEEN ws.window_start AND ws.window_start + ws.w - 1
      GROUP BY ALL)
SELECT recording_id, window_start, first(activity ORDER BY k DESC, activity) AS label
FROM c GROUP BY recording_id, window_start
"""


def cadence_by_activity_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, UTC start day and activity: recordings with step peaks in that
    activity, total peaks, and the pooled cadence sum(peaks - 1) / sum(duration) over
    recordings whose peaks span a positive time; follows a subject's pace over time."""
    per = act.cadence_by_label(*_peaks_and_labels(spark, data_dir))
    regs = read_table(spark, data_dir, "recordings").dropDuplicates(["recording_id"]).select(
        "recording_id", "subject_code", utc_date(F.col("started_at")).alias("day")
    )
    spans = F.col("duration_s") > 0
    steps = F.sum(F.when(spans, F.col("n_peaks") - 1))
    seconds = F.sum(F.when(spans, F.col("duration_s")))
    return (
        per.join(regs, "recording_id")
        .groupBy("subject_code", "day", "activity")
        .agg(
            F.count(F.lit(1)).alias("recordings"),
            F.sum("n_peaks").alias("n_peaks"),
            F.try_divide(steps, seconds).alias("cadence_hz"),
        )
        .withColumn("cadence_spm", F.col("cadence_hz") * 60)
    )


def subject_activity_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, UTC start day and activity: recordings, labelled samples, and minutes
    (each recording's labelled samples divided by its sampling rate); recordings
    without a rate add samples but no minutes."""
    counts = activity_counts(spark, data_dir)
    rates = sampling_rate(spark, data_dir).select("recording_id", "fs")
    regs = read_table(spark, data_dir, "recordings").dropDuplicates(["recording_id"]).select(
        "recording_id", "subject_code", utc_date(F.col("started_at")).alias("day")
    )
    minutes = F.try_divide(F.col("samples"), F.col("fs") * 60)
    return (
        counts.join(regs, "recording_id")
        .join(rates, "recording_id", "left")
        .groupBy("subject_code", "day", "activity")
        .agg(
            F.count(F.lit(1)).alias("recordings"),
            F.sum("samples").alias("samples"),
            F.sum(minutes).alias("minutes"),
        )
    )


SUBJECT_ACTIVITY_MINUTES_SQL = f"""
WITH c AS ({ACTIVITY_COUNTS_SQL}),
f AS ({SAMPLING_RATE_SQL}),
r AS (SELECT DISTINCT ON (recording_id) recording_id, subject_code,
             CAST(timezone('UTC', started_at) AS DATE) AS day FROM recordings)
SELECT r.subject_code, r.day, c.activity, count(*) AS recordings, sum(c.samples) AS samples,
       sum(c.samples / (f.fs * 60)) AS minutes
FROM c JOIN r USING (recording_id) LEFT JOIN f USING (recording_id)
GROUP BY r.subject_code, r.day, c.activity
"""
