"""Session-level helpers: reading named tables and locating shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that a table sent to all tasks may have.
HANDY_ROWS = 1 << 17


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write intermediate tables (stores, CSV exports, stream state) put
    them below this folder so every executor sees the same files.  The folder is
    read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Only a local-mode session without the
    setting gets a fresh scratch folder; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session with no setting: its own disk is the shared disk.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{label}/{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Later steps then share one computation and read only the columns they need,
    the planner knows the table's size, and a lost executor costs no more than
    reading its files again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def handy(df: DataFrame) -> DataFrame:
    """A :func:`stored` table of narrow rows, sent to all tasks that join it if it has few rows.

    The rows it is joined with then stay where they are, however low the planner's
    own limit is.  With more than ``HANDY_ROWS`` rows, the planner decides.
    """
    return F.broadcast(df) if df.count() <= HANDY_ROWS else df


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to; return it."""
    return checkpoint_root(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows (and partitioning)
    even when a lost executor forces tasks to be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
