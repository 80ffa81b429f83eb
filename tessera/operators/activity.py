"""Activity labels for accelerometer samples, row-count windows, and a forest classifier.

Overlapping annotations first become segments with one label each (see
:mod:`tessera.operators.intervals`), in which the samples' times are looked up.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.intervals import label_at, winning_segments
from tessera.operators.sampling import exact_split
from tessera.operators.signal import AXES, CHUNK_ROWS
from tessera.operators.tables import magnitude
from tessera.session import handy, stored

UNKNOWN = "unknown"
SIGNALS = [("x", "acc_x"), ("y", "acc_y"), ("z", "acc_z"), ("m", "magnitude"), ("f", "filtered")]
STATS = ["mean", "std", "min", "max", "var"]
FEATURE_COLUMNS = [f"{p}_{s}" for p, _ in SIGNALS for s in STATS]


def label_samples_of(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """Label each sample with the covering interval's label (highest priority, then the
    larger interval_id), or 'unknown'.

    ``samples``: recording_id, time_s (+ any columns, kept).  ``intervals``: as for
    :func:`tessera.operators.intervals.winning_segments`.
    """
    return label_at(samples, winning_segments(intervals), "activity", UNKNOWN)


def window_rows(labelled: DataFrame, rates: DataFrame) -> DataFrame:
    """Assign labelled (not 'unknown') filtered samples to their row-count windows.

    Positions ``pos`` are renumbered 0, 1, ... by line_no per recording after the
    'unknown' rows are dropped.  W = int(fs), step = W div 2; windows start at
    0, step, 2*step, ... while start < N - W.  Row pos belongs to windows
    k = max(0, ceil((pos - W + 1) / step)) .. floor(pos / step), limited to the
    last valid window.

    Rows are numbered within chunks, so that one long recording spreads over many
    tasks, and go on from the rows of earlier chunks.  Where :func:`tessera.operators.signal.lowpass`
    has ``counted`` the labelled samples, they stay where they are.  ``labelled`` is read more than once.
    """
    known = labelled.where((F.col("activity") != UNKNOWN) & F.col("filtered").isNotNull())
    if "nth" not in labelled.columns:
        known = known.withColumn("chunk", F.floor(F.col("line_no") / F.lit(CHUNK_ROWS)))
        in_order = Window.partitionBy("recording_id", "chunk").orderBy("line_no")
        known = known.withColumn("nth", F.row_number().over(in_order))
    counts = known.groupBy("recording_id", "chunk").agg(F.count(F.lit(1)).alias("_rows"))
    of_recording = Window.partitionBy("recording_id")
    sizes = counts.select(
        "recording_id",
        "chunk",
        (F.sum("_rows").over(of_recording.orderBy("chunk")) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(of_recording).alias("_n"),
    )
    blocks = (
        rates.select("recording_id", F.floor("fs").cast("long").alias("_w"))
        .join(sizes, "recording_id")
        .withColumn("_step", F.floor(F.col("_w") / 2).cast("long"))
        .where((F.col("_step") >= 1) & (F.col("_n") - F.col("_w") > 0))
        .withColumn("_kmax", F.floor((F.col("_n") - F.col("_w") - 1) / F.col("_step")).cast("long"))
    )
    rows = known.join(handy(stored(blocks, "blocks")), ["recording_id", "chunk"]).withColumn("pos", F.col("_before") + F.col("nth") - 1)
    lo = F.greatest(
        F.lit(0), F.ceil((F.col("pos") - F.col("_w") + 1) / F.col("_step"))
    ).cast("long")
    hi = F.least(F.col("_kmax"), F.floor(F.col("pos") / F.col("_step"))).cast("long")
    return (
        rows.where(lo <= hi)
        .withColumn("_k", F.explode(F.sequence(lo, hi)))
        .withColumn("window_start", F.col("_k") * F.col("_step"))
    )


def block_rows(labelled: DataFrame) -> DataFrame:
    """Assign all filtered samples, labelled or not, to blocks of one second.

    Blocks hold int(fs) samples and follow each other without a gap or an overlap; a
    shorter rest at a recording's end is left out.  ``window_start`` is the
    block's number.
    """
    size = F.floor("fs")
    block = F.floor(F.col("idx") / size)
    rows = labelled.where(F.col("filtered").isNotNull()).withColumn("window_start", block)
    return rows.where((block + 1) * size <= F.col("n_samples"))


def window_stats(windowed: DataFrame, *more: Column) -> DataFrame:
    """Per window: mean, sample std, min, max and sample variance of five signals, and
    the most frequent label (ties to the alphabetically first), with ``more`` aggregates.
    The ``magnitude`` is taken from the axes where it is not given.

    Labels are counted apart from the statistics: both then fit hash tables with a row
    for each window, where one aggregation of both would sort all samples.
    ``windowed`` is read twice.
    """
    if "magnitude" not in windowed.columns:
        windowed = windowed.withColumn("magnitude", magnitude(*AXES))
    aggs = [*more]
    for prefix, col in SIGNALS:
        aggs += [
            F.avg(col).alias(f"{prefix}_mean"),
            F.sqrt(F.var_samp(col)).alias(f"{prefix}_std"),
            F.min(col).alias(f"{prefix}_min"),
            F.max(col).alias(f"{prefix}_max"),
            F.var_samp(col).alias(f"{prefix}_var"),
        ]
    window = ["recording_id", "window_start"]
    counts = windowed.groupBy(*window, "activity").agg(F.count(F.lit(1)).alias("_n"))
    labels = counts.groupBy(*window).agg(F.min(F.struct(-F.col("_n"), "activity"))["activity"].alias("label"))
    return windowed.groupBy(*window).agg(*aggs).join(labels, window)


def split_windows(windows: DataFrame, share: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded stratified train/test split of windows by label (exact per-label quotas)."""
    return exact_split(windows, ["recording_id", "window_start"], share, seed, stratum="label")


def classification_report_of(scored: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """Per true class: precision, recall, F1 (0 where undefined) and support, plus
    'macro avg' and 'weighted avg' rows."""
    pairs = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("_n"))
    truth = pairs.groupBy(label).agg(F.sum("_n").alias("support"))
    predicted = pairs.groupBy(F.col(prediction).alias(label)).agg(F.sum("_n").alias("_pred"))
    hits = pairs.where(F.col(label) == F.col(prediction)).select(label, F.col("_n").alias("_tp"))
    per = (
        truth.join(predicted, label, "left")
        .join(hits, label, "left")
        .select(
            F.col(label).alias("class"),
            F.coalesce(F.try_divide(F.col("_tp"), F.col("_pred")), F.lit(0.0)).cast("double").alias("precision"),
            F.coalesce(F.try_divide(F.col("_tp"), F.col("support")), F.lit(0.0)).cast("double").alias("recall"),
            F.col("support").cast("long").alias("support"),
        )
        .withColumn(
            "f1",
            F.coalesce(
                F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                F.lit(0.0),
            ),
        )
    )
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("class"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.alias("support"),
    )
    cols = ["class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))


def fit_forest(windows: DataFrame, num_trees: int = 100, seed: int = 42) -> PipelineModel:
    """A random forest that adds ``predicted``, the label it gives to a window's statistics."""
    # Every part of the windows sends statistics of all tree nodes, however few windows it
    # has, so there are no more parts than tasks that run at a time.
    parts = windows.sparkSession.sparkContext.defaultParallelism
    data = windows.na.fill(0.0, subset=FEATURE_COLUMNS).coalesce(parts)
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep").fit(data)
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_y", numTrees=num_trees, seed=seed, maxDepth=10
    )
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return Pipeline(stages=[assembler, forest, back]).fit(indexer.transform(data))


def predict_activity(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Add ``predicted`` to windows, labelled or not."""
    return model.transform(windows.na.fill(0.0, subset=FEATURE_COLUMNS)).select(*windows.columns, "predicted")


def forest_classify(split: DataFrame, num_trees: int = 100, seed: int = 42) -> DataFrame:
    """Train a random forest on the 'train' windows and predict the 'test' windows.

    Returns the test windows with ``predicted`` (a label string), NULL if there
    are no 'train' windows.
    """
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    if train.isEmpty():
        return test.withColumn("predicted", F.lit(None).cast("string"))
    return predict_activity(fit_forest(train, num_trees, seed), test)


def bouts_of(labelled: DataFrame, peaks: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Unbroken runs of samples with the same activity, with their steps and cadence.

    ``labelled`` has recording_id, idx, time_s and activity, ``peaks`` the idx of the
    step peaks.  Runs are found within chunks of ``chunk_rows`` samples and joined
    where they go on in the next one.  Runs of 'unknown' end a bout and form none.
    """
    steps = peaks.select("recording_id", "idx", F.lit(True).alias("_step"))
    rows = labelled.select("recording_id", "idx", "time_s", "activity").join(steps, ["recording_id", "idx"], "left")
    rows = rows.withColumn("_chunk", F.floor(F.col("idx") / chunk_rows))
    here = Window.partitionBy("recording_id", "_chunk").orderBy("idx")
    at = F.struct("idx", "time_s")
    step = F.when(F.col("_step"), at)
    pieces = (
        rows.withColumn("_new", (~F.lag("activity").over(here).eqNullSafe(F.col("activity"))).cast("int"))
        .withColumn("_piece", F.sum("_new").over(here))
        .groupBy("recording_id", "_chunk", "_piece", "activity")
        .agg(
            *(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("samples")),
            *(F.count("_step").alias("steps"), F.min(step).alias("first_step"), F.max(step).alias("last_step")),
        )
    )
    # A few pieces for each chunk and activity, so that a recording's fit one window.
    in_order = Window.partitionBy("recording_id").orderBy("first")
    starts = ~F.lag("activity").over(in_order).eqNullSafe(F.col("activity")) & (F.col("activity") != UNKNOWN)
    bouts = (
        pieces.withColumn("_starts", starts.cast("int"))
        .withColumn("bout_no", F.sum("_starts").over(in_order))
        .where(F.col("activity") != UNKNOWN)
        .groupBy("recording_id", "bout_no", "activity")
        .agg(
            *(F.min("first").alias("first"), F.max("last").alias("last")),
            *(F.sum("samples").alias("samples"), F.sum("steps").alias("steps")),
            *(F.min("first_step").alias("first_step"), F.max("last_step").alias("last_step")),
        )
    )
    duration = F.col("last_step.time_s") - F.col("first_step.time_s")
    return bouts.select(
        *("recording_id", "bout_no", "activity"),
        F.col("first.time_s").alias("start_s"),
        F.col("last.time_s").alias("end_s"),
        *("samples", "steps"),
        F.when(duration > 0, 60 * (F.col("steps") - 1) / duration).alias("cadence_spm"),
    )


def cadence_by_label(peaks: DataFrame, labels: DataFrame) -> DataFrame:
    """Per recording and activity (not 'unknown'): peaks, duration, cadence and mean height."""
    joined = peaks.join(labels.select("recording_id", "line_no", "activity"), ["recording_id", "line_no"])
    per = joined.where(F.col("activity") != UNKNOWN).groupBy("recording_id", "activity").agg(
        F.count(F.lit(1)).alias("n_peaks"),
        (F.max_by("time_s", "idx") - F.min_by("time_s", "idx")).alias("duration_s"),
        F.avg("height").alias("mean_peak_height"),
    )
    cadence = F.when(F.col("duration_s") > 0, (F.col("n_peaks") - 1) / F.col("duration_s"))
    return per.select(
        "recording_id",
        "activity",
        "n_peaks",
        "duration_s",
        cadence.alias("cadence_hz"),
        (cadence * 60).alias("cadence_spm"),
        "mean_peak_height",
    )

