"""What people did between and beyond the annotations of their recordings.

Reads the raw accelerometer lines (``accel_samples``), the annotations
(``activity_intervals``) and the registrations (``recordings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import activity as act
from tessera.operators.metrics import accuracy
from tessera.operators.sampling import exact_split
from tessera.plans.accel import labelled_windows, peaks_of, prepare, prepare_labelled
from tessera.session import checkpointed, read_table, stored

TEST_SHARE = 0.3


def activity_timeline(spark: SparkSession, data_dir: str, num_trees: int = 100) -> DataFrame:
    """The activity in every second of every recording, annotated or not.

    A forest learns from all labelled windows and predicts gapless blocks of one
    second.  ``annotated`` is the most frequent annotation in a block, so the two can be
    compared.  Without any labelled window there is nothing to learn from and no row.
    """
    prep = prepare_labelled(spark, data_dir, times=True)
    # Both the windows and the blocks are cut from the filtered samples.
    filtered = stored(prep.filtered, "filtered")
    windows = checkpointed(act.window_stats(act.window_rows(filtered.drop("time_s", "idx", "fs", "n_samples"), prep.rates)))
    ends = F.min_by("time_s", "idx").alias("start_s"), F.max_by("time_s", "idx").alias("end_s")
    blocks = act.window_stats(act.block_rows(filtered), *ends)
    if windows.isEmpty():
        predicted = blocks.limit(0).withColumn("predicted", F.lit(None).cast("string"))
    else:
        predicted = act.predict_activity(act.fit_forest(windows, num_trees), blocks)
    return predicted.select(
        "recording_id",
        F.col("window_start").cast("long").alias("block_no"),
        "start_s",
        "end_s",
        F.col("label").alias("annotated"),
        "predicted",
    )


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken bout of an activity with its duration, samples, steps and cadence."""
    prep = prepare(spark, data_dir)
    samples = prep.samples.select("recording_id", "idx", "time_s")
    return act.bouts_of(act.label_samples_of(samples, read_table(spark, data_dir, "activity_intervals")), peaks_of(prep))


def split_by_subject(windows: DataFrame, share: float = TEST_SHARE, seed: int = 42) -> DataFrame:
    """Add ``split``, 'train' or 'test', the same for all windows of a ``subject``.

    About ``share`` of the subjects are drawn for the test, at least one, and never
    all of several.
    """
    subjects = checkpointed(windows.select("subject").distinct())
    n = subjects.count()
    wanted = max(min(round(share * n), n - 1), 1)
    drawn = exact_split(subjects, ["subject"], wanted / max(n, 1), seed)
    return windows.join(drawn, "subject")


def activity_unseen_subjects(spark: SparkSession, data_dir: str, num_trees: int = 100) -> DataFrame:
    """How well activities are recognised for people the forest has never seen.

    The row 'windows' draws test windows at random, so that a person's other windows
    help to recognise them; the row 'subjects' tests on other people than it learns
    from.  The gap between the two shows how far a reported accuracy holds for new users.
    """
    known = read_table(spark, data_dir, "recordings").dropDuplicates(["recording_id"]).select("recording_id", "subject_code")
    # An unregistered recording is a subject of its own.
    subject = F.struct("subject_code", F.when(F.col("subject_code").isNull(), F.col("recording_id")).alias("recording_id"))
    windows = checkpointed(
        labelled_windows(spark, data_dir)
        .join(known, "recording_id", "left")
        .withColumn("subject", subject.cast("string"))
        .drop("subject_code")
    )
    out = None
    for name, split in (("windows", act.split_windows(windows)), ("subjects", split_by_subject(windows))):
        split = checkpointed(split)
        sides = split.groupBy("subject").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("tested")
        )
        shared = F.count_if((F.col("tested") > 0) & (F.col("tested") < F.col("n")))
        counts = sides.agg(
            F.lit(name).alias("split"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("windows"),
            F.coalesce(F.sum("tested"), F.lit(0)).alias("test_windows"),
            shared.alias("shared_subjects"),
        )
        row = counts.join(accuracy(act.forest_classify(split, num_trees), "label", "predicted"))
        out = row if out is None else out.unionByName(row)
    return out
