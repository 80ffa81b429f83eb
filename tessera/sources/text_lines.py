"""Lines of text files with their numbers, read by many tasks per file.

Spark cuts a large file into blocks and reads each in its own task.  A line's
number is its place in its block plus the lines of the file's earlier blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored

#: For text readers: other characters that some tools take for line ends are part of a line.
LINE_OPTIONS = {"lineSep": "\n"}


def relative_name(source: str) -> Column:
    """The path below ``source`` of the file that a row was read from."""
    root = re.escape(source.rstrip("/"))
    return F.regexp_extract(F.col("_metadata.file_path"), root + "/(.*)$", 1)


def scanned_lines(scan: DataFrame, name: Column) -> DataFrame:
    """The rows of a text reader with their file and block, as :func:`numbered_lines` takes them."""
    return scan.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(scanned: DataFrame) -> DataFrame:
    """Turn lines (file_name, block, line), in the order read, into (file_name, line_no, line).

    The lines are stored once, as a second scan might cut the files elsewhere.
    """
    placed = stored(scanned.withColumn("_at", F.monotonically_increasing_id()), "lines")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("file_name", "block")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return placed.join(stored(blocks, "blocks"), ["file_name", "block"]).select("file_name", number.alias("line_no"), "line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in ``folder``: file_name, line_no from 1, and line.

    A final line break ends the last line rather than starting an empty one.
    """
    return numbered_lines(scanned_lines(spark.read.options(**LINE_OPTIONS).text(folder), relative_name(folder)))
