"""Turn overlapping annotated intervals into segments with one label each, and look times up in them.

The ends of a recording's intervals are put in order of time and cut into blocks
of bounded size.  Each block is swept on its own: it needs the intervals that
begin or end in it and, of those that cover it whole, only the winning one.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import dense_index_within
from tessera.session import handy, stored

#: Interval ends that are swept in one go.
BLOCK_ENDS = 1 << 13
#: Samples and segments meet within buckets of this many seconds.
BUCKET_SECONDS = 60.0
#: Segments of a bucket that are looked through for each of its rows.
FEW_SEGMENTS = 8
#: More than the binary digits of any number of blocks.
_LEVELS = 48

_SEGMENTS = "recording_id long, start_s double, end_s double, label string"


_NODES = "array<struct<level:int,node:long>>"


def _covering_nodes(first: int, end: int) -> list[tuple[int, int]]:
    """The blocks from ``first`` up to ``end`` as a few nodes; node n of level k holds the 2**k blocks from n * 2**k."""
    nodes, level = [], 0
    while first < end:
        if first % 2:
            nodes.append((level, first))
            first += 1
        if end % 2:
            end -= 1
            nodes.append((level, end))
        first, end, level = first // 2, end // 2, level + 1
    return nodes


def sweep_block(block: pa.Table) -> pa.Table:
    """The segments of one block, from the intervals with an end in it.

    A segment has the label of the interval with the highest priority, then the
    largest id, among those open.  Time that no interval covers has no segment.
    """
    rows = block.to_pylist()
    start, stop, cover = rows[0]["from_s"], rows[0]["to_s"], rows[0]["cover"]
    stop = math.inf if stop is None else stop
    waiting = sorted(
        {(r["start_s"], -r["priority"], -r["interval_id"], math.inf if r["end_s"] is None else r["end_s"], r["label"]) for r in rows}
    )
    times = sorted({t for w in waiting for t in (w[0], w[3]) if start <= t < stop} | {start})
    around = cover and (-cover["priority"], -cover["interval_id"], stop, cover["label"])
    segments, open_, nth = [], [around] if around else [], 0
    for time, following in zip(times, [*times[1:], stop], strict=True):
        while nth < len(waiting) and waiting[nth][0] <= time:
            heapq.heappush(open_, waiting[nth][1:])
            nth += 1
        while open_ and open_[0][2] <= time:
            heapq.heappop(open_)
        if open_ and time < following:
            if segments and segments[-1][1:] == (time, open_[0][3]):
                time = segments.pop()[0]
            segments.append((time, following, open_[0][3]))
    columns = list(zip(*segments, strict=True)) or [(), (), ()]
    ends = [None if e == math.inf else e for e in columns[1]]
    return pa.table(
        {
            "recording_id": pa.array([rows[0]["recording_id"]] * len(segments), pa.int64()),
            "start_s": pa.array(columns[0], pa.float64()),
            "end_s": pa.array(ends, pa.float64()),
            "label": pa.array(columns[2], pa.string()),
        }
    )


def winning_segments(intervals: DataFrame, block_ends: int = BLOCK_ENDS) -> DataFrame:
    """Segments (recording_id, start_s, end_s, label) that do not overlap, from ``intervals`` that may.

    ``intervals``: interval_id, recording_id, start_s, end_s (NULL = open), label,
    priority; copies of an interval count once and intervals with end_s <= start_s
    cover nothing.  Where several cover a time, the highest priority wins, then
    the larger interval_id.
    """
    valid = intervals.dropDuplicates(["interval_id"]).where(F.col("end_s").isNull() | (F.col("end_s") > F.col("start_s")))
    ends = valid.select(
        *("recording_id", "interval_id", "start_s", "end_s", "label", "priority"),
        F.explode(F.array_compact(F.array("start_s", "end_s"))).alias("at"),
    )
    placed = dense_index_within(ends, ["recording_id"], ["at", "interval_id"]).withColumn(
        "block", F.floor(F.col("idx") / block_ends)
    )
    in_order = Window.partitionBy("recording_id").orderBy("block")
    blocks = placed.groupBy("recording_id", "block").agg(F.min("at").alias("from_s")).select(
        "*",
        F.lead("from_s").over(in_order).alias("to_s"),
        F.count(F.lit(1)).over(Window.partitionBy("recording_id")).alias("blocks"),
    )
    # The winner among the intervals that cover a block whole.
    winner = F.max(F.struct("priority", "interval_id", "label"))
    reach = placed.groupBy("recording_id", "interval_id", "priority", "label", F.col("end_s").isNull().alias("open")).agg(
        (F.min("block") + 1).alias("first"), F.max("block").alias("last")
    )
    whole = reach.join(blocks.select("recording_id", "blocks").distinct(), "recording_id").withColumn(
        "last", F.when(F.col("open"), F.col("blocks")).otherwise(F.col("last"))
    )
    covering_nodes = F.udf(_covering_nodes, _NODES, useArrow=False)
    nodes = (
        whole.where(F.col("first") < F.col("last"))
        .select("*", F.inline(covering_nodes("first", "last")))
        .groupBy("recording_id", "level", "node")
        .agg(winner.alias("best"))
    )
    covers = (
        blocks.select("recording_id", "block", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level"))
        .withColumn("node", F.expr("shiftright(block, level)"))
        .join(nodes, ["recording_id", "level", "node"])
        .groupBy("recording_id", "block")
        .agg(F.max("best").alias("cover"))
    )
    return (
        placed.drop("at", "idx")
        .join(blocks.join(covers, ["recording_id", "block"], "left"), ["recording_id", "block"])
        .groupBy("recording_id", "block")
        .applyInArrow(sweep_block, _SEGMENTS)
    )


def _bucket(t: str) -> Column:
    """The time bucket of ``t``; times too far out for a whole number share the last one."""
    far = F.lit(9e18)
    return F.floor(F.greatest(-far, F.least(far, F.col(t) / F.lit(BUCKET_SECONDS))))


def label_at(times: DataFrame, segments: DataFrame, name: str, otherwise: str) -> DataFrame:
    """Add the label of the segment that holds each row's ``time_s``.

    ``segments`` must not overlap within a recording.  Rows and segments meet within
    time buckets; each bucket also gets the last segment that began before it.  The
    few segments of a bucket are looked through for each row, so that rows stay where
    they are.  Only in buckets with more than ``FEW_SEGMENTS`` are rows and segments
    sorted together.  ``times`` is read more than once.
    """
    rows = times.withColumn("_bucket", _bucket("time_s"))
    key = ["recording_id", "_bucket"]
    own = segments.select(
        "recording_id", _bucket("start_s").alias("_bucket"), F.struct("start_s", "end_s", "label").alias("_segment")
    )
    in_bucket = Window.partitionBy(*key).orderBy("_segment")
    begun = own.withColumn("_nth", F.row_number().over(in_bucket)).groupBy(*key).agg(
        F.max("_segment").alias("_last"),
        (F.max("_nth") > FEW_SEGMENTS).alias("_many"),
        F.collect_list(F.when(F.col("_nth") <= FEW_SEGMENTS, F.col("_segment"))).alias("_begun"),
    )
    buckets = rows.select(*key).distinct().join(begun, key, "full")
    before = Window.partitionBy("recording_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.array(F.last("_last", True).over(before))
    held = buckets.select(
        *key,
        F.coalesce("_many", F.lit(False)).alias("_many"),
        F.array_compact(F.when(F.col("_begun").isNull() | F.col("_many"), carried).otherwise(F.concat(carried, "_begun"))).alias("_segments"),
    )
    held = stored(held.where(F.col("_many") | (F.size("_segments") > 0)), "bucket-segments")

    def label(last: Column) -> Column:
        holds = last["end_s"].isNull() | (F.col("time_s") < last["end_s"])
        return F.coalesce(F.when(holds, last["label"]), F.lit(otherwise)).alias(name)

    seen = rows.join(handy(held), key, "left")
    last = F.array_max(F.filter("_segments", lambda s: s["start_s"] <= F.col("time_s")))
    found = seen.where(~F.coalesce("_many", F.lit(False))).withColumn("_last", last).select(*times.columns, label(F.col("_last")))
    crowded = held.where("_many")
    if crowded.isEmpty():
        return found
    marks = own.join(crowded.select(*key), key).withColumn("time_s", F.col("_segment.start_s")).unionByName(
        crowded.select(*key, F.explode("_segments").alias("_segment"), F.lit(float("-inf")).alias("time_s"))
    )
    marked = rows.join(crowded.select(*key), key).withColumn("_is_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    # Segments come before the rows of the same time, as they hold their start.
    so_far = Window.partitionBy(*key).orderBy("time_s", F.col("_is_row").asc_nulls_first())
    last = F.last("_segment", True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return found.unionByName(marked.withColumn("_last", last).where("_is_row").select(*times.columns, label(F.col("_last"))))
