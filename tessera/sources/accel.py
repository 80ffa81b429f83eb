"""Raw accelerometer file lines (``accel_samples``) to clean typed samples.

Cells arrive as text.  A cell is a number when, after trimming white space,
it is an optional sign, digits with an optional fraction (or a fraction
alone) and an optional exponent; ``NaN``, comma decimals, suffixes such as
``d``, other text, empty cells and NULL are not.  The optional fifth column is
acceptable when absent (NULL) or holding anything but a missing-value marker.
Repeated lines (same recording and line number) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Texts a fifth CSV cell uses to say "no value".
MISSING_MARKERS = ["NaN", "nan", "NA", "N/A", "n/a", "null", "NULL", "None"]

AXES = ["time_s", "acc_x", "acc_y", "acc_z"]

SAMPLE_COLUMNS = ["recording_id", "line_no", "time_s", "acc_x", "acc_y", "acc_z", "magnitude"]


# White space trimmed from cells: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _trimmed(cell: Column) -> Column:
    return F.btrim(cell, F.lit(WHITE_SPACE))


def parse_number(cell: Column) -> Column:
    """The cell as a double when it is a number by the rule above, else NULL."""
    t = _trimmed(cell)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def extra_missing(cell: Column) -> Column:
    t = _trimmed(cell)
    return cell.isNotNull() & ((t == "") | t.isin(MISSING_MARKERS))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (recording_id, line_no).

    Rows that share the key are whole copies, so a distinct over all columns
    gives the same rows; it plans a hash aggregate with map-side partial
    de-duplication, where a key-only de-duplication of string columns would sort.
    """
    return raw.select("recording_id", "line_no", *AXES, "extra").distinct()


def classify(raw: DataFrame) -> DataFrame:
    """Distinct lines with parsed cells and ``reason`` (NULL for clean lines)."""
    return _judged(distinct_lines(raw))


def _judged(lines: DataFrame) -> DataFrame:
    parsed = lines.select(
        "recording_id",
        "line_no",
        *[parse_number(F.col(c)).alias(f"_{c}") for c in AXES],
        *[F.col(c) for c in [*AXES, "extra"]],
    )
    reason = F.lit(None).cast("string")
    for c in reversed(AXES):
        reason = F.when(F.col(f"_{c}").isNull(), F.lit(f"{c} is not a number")).otherwise(reason)
    reason = F.when(F.col(f"_{AXES[0]}").isNotNull() & F.col("_acc_x").isNotNull()
                    & F.col("_acc_y").isNotNull() & F.col("_acc_z").isNotNull()
                    & extra_missing(F.col("extra")), F.lit("extra is missing")).otherwise(reason)
    return parsed.withColumn("reason", reason)


def clean_samples(raw: DataFrame) -> DataFrame:
    """Clean typed samples with the acceleration magnitude."""
    return clean_of(classify(raw))


def repeated_samples(raw: DataFrame) -> DataFrame:
    """As :func:`clean_samples`, but repeated lines are still there, for jobs that sort the samples anyway."""
    return clean_of(_judged(raw))


def clean_of(classified: DataFrame) -> DataFrame:
    """Clean samples from the output of :func:`classify`."""
    c = classified.where(F.col("reason").isNull())
    x, y, z = F.col("_acc_x"), F.col("_acc_y"), F.col("_acc_z")
    return c.select(
        "recording_id",
        "line_no",
        F.col("_time_s").alias("time_s"),
        x.alias("acc_x"),
        y.alias("acc_y"),
        z.alias("acc_z"),
        F.sqrt(x * x + y * y + z * z).alias("magnitude"),
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Rejected distinct lines with recording, line number, cells and reason."""
    return rejected_of(classify(raw))


def rejected_of(classified: DataFrame) -> DataFrame:
    """Rejected lines from the output of :func:`classify`."""
    return classified.where(F.col("reason").isNotNull()).select(
        "recording_id", "line_no", *AXES, "extra", "reason"
    )
