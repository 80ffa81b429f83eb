"""General table operators used across the jobs: renaming, cleaning, selecting,
joining with suffixes, ordered heads, period slices and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.accel import parse_number


def rename_columns(df: DataFrame, names: Sequence[str] | dict[str, str]) -> DataFrame:
    """Rename by position (a list renames the first len(names) columns and keeps the
    rest) or by name (a mapping)."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(dict(names))
    cols = list(df.columns)
    if len(names) > len(cols):
        raise ValueError("more names than columns")
    return df.toDF(*names, *cols[len(names):])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or floating NaN) in any column of ``subset`` (default: all)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn text columns into doubles; text that is not a plain number becomes NULL."""
    return df.withColumns({c: parse_number(F.col(c).cast("string")) for c in cols})


def select_features(df: DataFrame, wanted: Sequence[str], drop: Sequence[str] = ()) -> DataFrame:
    """Keep the wanted columns that exist (first of any repeated name), minus ``drop``."""
    seen, keep = set(), []
    for i, name in enumerate(df.columns):
        if name in wanted and name not in drop and name not in seen:
            seen.add(name)
            keep.append(i)
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def join_with_suffixes(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Left join on ``on``; other columns present on both sides get the two suffixes."""
    shared = (set(left.columns) & set(right.columns)) - set(on)
    lhs = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    rhs = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return lhs.join(rhs, list(on), "left")


def head(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (planned as a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def slice_period(df: DataFrame, ts_col: str, start: str, end: str) -> DataFrame:
    """Rows with start <= ts < end; the filter reaches the scan."""
    ts, kind = F.col(ts_col), df.schema[ts_col].dataType
    return df.where((ts >= F.lit(start).cast(kind)) & (ts < F.lit(end).cast(kind)))


def drop_unusable(df: DataFrame, col: str, sentinel: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL, empty or equal to ``sentinel``."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != "") & (c != sentinel))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (NULL excluded), most frequent first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(col))
    )


def magnitude(*cols: str | Column) -> Column:
    """Euclidean norm of the given columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    total = parts[0] * parts[0]
    for p in parts[1:]:
        total = total + p * p
    return F.sqrt(total)
