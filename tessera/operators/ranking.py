"""Top-k per group without sending a whole group to one task.

``row_number() <= k`` over a window is planned by Spark as a partial
group limit on the map side (each input partition keeps at most k rows per
group before the shuffle) followed by the final limit, so a group holding a
large share of the rows ships at most k rows per map task.  Spark applies the
partial limit only up to ``spark.sql.optimizer.windowGroupLimitThreshold``;
:func:`first_per_group` raises that setting when k is above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _allow_group_limit(df: DataFrame, k: int) -> None:
    conf = df.sparkSession.conf
    current = int(conf.get(_LIMIT_SETTING, "1000"))
    if 0 <= current < k:
        conf.set(_LIMIT_SETTING, str(k))


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order_by`` order, numbered 1..k."""
    _allow_group_limit(df, k)
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
