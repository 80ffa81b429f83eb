"""Compute gait metrics per recording as its sample lines arrive, in any order and
with repeats, including a very long recording.

Raw lines are logged per recording bucket and rejected lines are set aside as
they arrive.  After a batch, the gait metrics of the recordings the batch
touched are rebuilt from all their logged lines (repeated lines count once) by
the same chunked filtering and peak detection as the batch job, so a long
recording is still spread over many tasks; a line arriving out of order shifts
the positions of every later sample, so a touched recording is rebuilt whole.
The other recordings of the touched buckets keep their stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import signal as sig
from tessera.plans.accel import peaks_of, prepare_lines
from tessera.session import checkpointed, stored
from tessera.sources import accel as src
from tessera.streaming.engine import (
    drain,
    file_stream,
    hash_bucket,
    log_batch,
    overwrite_partitions,
    read_log,
    read_or_empty,
    read_touched,
)

BUCKETS = 64

LINE_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("time_s", T.StringType()),
        T.StructField("acc_x", T.StringType()),
        T.StructField("acc_y", T.StringType()),
        T.StructField("acc_z", T.StringType()),
        T.StructField("extra", T.StringType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType()), T.StructField("n_samples", T.LongType())]
    + [T.StructField("fs", T.DoubleType()), T.StructField("n_peaks", T.LongType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in [
            "first_peak_s",
            "last_peak_s",
            "cadence_hz",
            "cadence_spm",
            "mean_peak_height",
            "step_length_amp",
            "step_length_weinberg",
        ]
    ]
)

STORED_SCHEMA = T.StructType([*METRICS_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def gait_from_lines(raw: DataFrame) -> DataFrame:
    """Gait metrics of every recording in ``raw`` (raw lines)."""
    prep = prepare_lines(raw)
    return sig.gait_metrics_of(prep.rates, peaks_of(prep))


def run(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every line file landed in ``source``; return the current gait metrics."""
    log_path, metrics, rejected = f"{state}/lines", f"{state}/gait_metrics", f"{state}/rejected"

    def handle(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        overwrite_partitions(
            src.rejected_lines(batch).withColumn("batch", F.lit(int(epoch))), rejected, ["batch"]
        )
        touched = log_batch(batch.withColumn("bucket", hash_bucket("recording_id", BUCKETS)), log_path, epoch)
        logged = read_log(session, log_path, LINE_SCHEMA).where(F.col("batch") == int(epoch))
        # A row for each recording; stored, so that the planner need not shuffle the lines to find theirs.
        recordings = stored(logged.select("recording_id").distinct(), "touched-recordings")
        lines = read_touched(session, log_path, LINE_SCHEMA, touched).drop("bucket").join(
            recordings, "recording_id", "left_semi"
        )
        fresh = gait_from_lines(lines).withColumn("bucket", hash_bucket("recording_id", BUCKETS))
        kept = (
            read_or_empty(session, metrics, STORED_SCHEMA)
            .join(touched, "bucket", "left_semi")
            .join(recordings, "recording_id", "left_anti")
        )
        # materialised first: the bucket partitions read here are rewritten below
        rows = checkpointed(fresh.unionByName(kept.select(*fresh.columns)))
        overwrite_partitions(rows, metrics, ["bucket"])

    drain(file_stream(spark, source, LINE_SCHEMA, files_per_batch=files_per_batch), handle, f"{state}/checkpoint")
    return read_or_empty(spark, metrics, METRICS_SCHEMA).select(*METRICS_SCHEMA.fieldNames())
