"""Ingest integer CSV files as they land in a folder, each exactly once.

Landed files are read line by line, a large one by many tasks, and validated
exactly as the batch ingest does.
Every batch is written to its own ``batch`` partition of the lookup-clustered
table (and of the rejected-lines table) with dynamic partition overwrite; the
file source assigns files to batches in its checkpoint, so a replayed batch
holds the same files and rewrites the same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import integer_csv as icsv
from tessera.sources.text_lines import LINE_OPTIONS, numbered_lines, relative_name, scanned_lines
from tessera.streaming.engine import drain, file_stream, overwrite_partitions, read_or_empty


def run(
    spark: SparkSession,
    source: str,
    state: str,
    name_column: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest every CSV file landed in ``source``; return the ingested table.

    Files are named by their path below ``source``, or by the partition column
    ``name_column`` when the landing folders are laid out as ``name=value``.
    ``state`` holds the checkpoint, the table and the rejected lines.
    """
    fields = [T.StructField("value", T.StringType())]
    if name_column:
        fields.append(T.StructField(name_column, T.StringType()))
    stream = file_stream(
        spark, source, T.StructType(fields), fmt="text", files_per_batch=files_per_batch, **LINE_OPTIONS
    )
    stream = scanned_lines(stream, F.col(name_column) if name_column else relative_name(source))
    table, rejected = f"{state}/table", f"{state}/rejected"

    def handle(batch: DataFrame, epoch: int) -> None:
        classified = icsv.classify_lines(numbered_lines(batch))
        rows = icsv.valid_rows(classified).withColumn("batch", F.lit(int(epoch)))
        icsv.write_lookup_table(rows, table, mode="overwrite", partition_by=("batch",))
        bad = icsv.rejected_rows(classified).withColumn("batch", F.lit(int(epoch)))
        overwrite_partitions(bad, rejected, ["batch"])

    drain(stream, handle, f"{state}/checkpoint")
    return read_or_empty(spark, table, icsv.KEYED_SCHEMA).select(
        "file_name", "line_no", *icsv.INTEGER_COLUMNS
    )
