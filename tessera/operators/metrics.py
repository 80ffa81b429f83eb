"""Model quality measures computed as aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Root mean squared error, one row."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def accuracy(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, one row."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))
