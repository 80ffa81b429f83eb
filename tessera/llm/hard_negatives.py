"""Mine hard negatives: rows of another label that lie almost as close to an anchor as its positives.

Closeness is the inner product of vectors in whole numbers, so results are exact.

Vectors are kept by dimension.  For each anchor the dimensions are read in
descending order of the anchor's magnitude.  After every few of them, the
smallest and largest values of those still unread bound what any row can gain or
lose.  Rows that can no longer reach a wanted range of scores, or that enough
others are sure to beat, drop out, until few rows remain to be read to the end.

Every anchor meets every row: rows are dealt into slices and anchors into
groups, and each pair of a slice and a group is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Vectors are compared in whole multiples of 1 / SCALE.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
#: Rows in a slice and anchors in a group, about.
SLICE, GROUP = 8192, 16384
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Squared length up to which all scores fit 64 bits.
_LONGEST = 2.0**62


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """The rows that take part, as id, label and a vector of whole numbers."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v * SCALE).cast("double"))
    named = rows.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    whole = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("vector", scaled)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    # Of rows that share an id, one takes part.
    return whole.where(squares <= _LONGEST).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.*"
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as columns; shorter ones end in zeros."""
    column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    sizes, values = np.diff(offsets), column.values.to_numpy()[offsets[0] : offsets[-1]]
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes), row] = values
    return out


def best_in_windows(
    query: np.ndarray, columns: np.ndarray, windows: list[tuple[float, float]], most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be among the ``most`` highest scores within one of ``windows``, and their scores.

    ``columns`` holds a row of values per dimension, ``query`` a value for each.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.sort(np.stack([query * columns.min(axis=1), query * columns.max(axis=1)]), axis=0)[:, order]
    # What the dimensions from each place in the order on add at least and at most.
    rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype), axis=1)
    lows = [low for low, _ in windows]
    alive, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        part = columns[read] if len(alive) == columns.shape[1] else columns[np.ix_(read, alive)]
        scores = scores + query[read] @ part
        least, greatest = rest[:, min(at + STEP, len(order))]
        possible = np.zeros(len(alive), bool)
        for i, (_, high) in enumerate(windows):
            # The lowest score that counts rises to what enough rows are sure to reach within the window.
            certain = scores[(scores + least >= lows[i]) & (scores + greatest <= high)]
            if len(certain) >= most:
                lows[i] = max(lows[i], np.partition(certain, -most)[-most] + least)
            possible |= (scores + greatest >= lows[i]) & (scores + least <= high)
        if not possible.all():
            alive, scores = alive[possible], scores[possible]
    return alive, scores


def negative_window(positive_score: int) -> tuple[int, int]:
    """The least and greatest score of a positive's negatives; none fits below a score of 0."""
    return -(-positive_score * LOWEST // 100), positive_score * HIGHEST // 100


def _search(rows: pa.Table, anchors: pa.Table, most: int) -> Iterator[tuple]:
    """For one slice and one group: (anchor, positive, its score, found row, its score)."""
    rows = rows.sort_by("label")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    both = _matrix(pa.chunked_array([*rows["vector"].chunks, *anchors["vector"].chunks]))
    if np.abs(both).max(initial=0) ** 2 * len(both) >= 2**53:
        # Too large for exact sums of floating-point numbers.
        both = np.vectorize(int, otypes=[object])(both)
    columns, queries = both[:, : len(ids)], both[:, len(ids) :]
    about = (anchors[c].to_pylist() for c in ("id", "label", "positives"))
    for query, anchor, label, positives in zip(queries.T, *about, strict=True):
        first, end = np.searchsorted(labels, [label, label + 1])
        if positives is None:
            parts, windows, positives = [(first, end)], [(-np.inf, np.inf)], [{"id": None, "score": None}]
        else:
            parts, windows = [(0, first), (end, len(ids))], [negative_window(p["score"]) for p in positives]
        for start, stop in parts:
            if start == stop:
                continue
            # One more than wanted, as the anchor may be among them.
            found, scores = best_in_windows(query, columns[:, start:stop], windows, most + 1)
            found = ids[start + found]
            order = np.lexsort((found, -scores.astype(np.int64)))
            order = order[found[order] != anchor]
            found, scores = found[order], scores[order]
            for positive, (low, high) in zip(positives, windows, strict=True):
                for i in np.flatnonzero((scores >= low) & (scores <= high))[:most]:
                    yield anchor, positive["id"], positive["score"], int(found[i]), int(scores[i])


_FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


def closest_rows(rows: DataFrame, anchors: DataFrame, most: int) -> DataFrame:
    """The ``most`` closest rows for each anchor, with ``rank`` from 1; ties go to the smaller id.

    ``rows`` has id, label and vector, ``anchors`` also ``positives``.  Where
    that is null, other rows of the anchor's label are searched.  Else rows of
    other labels are, for each positive's id and score within its window.
    Both tables should be stored.
    """
    slices, groups = -(-rows.count() // SLICE) or 1, -(-anchors.count() // GROUP) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own)
        # Columns of their own, as both sides may come from the same table.
        own_columns = [F.col(c).alias(c) for c in df.columns]
        return df.select(*own_columns, part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = list(_search(rows, anchors, most)) if len(rows) and len(anchors) else []
        columns = zip(*found, strict=True) if found else [[]] * len(_FOUND)
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(_FOUND, columns, strict=True)})

    found = (
        dealt(rows, "slice", slices, "group", groups)
        .groupBy("slice", "group")
        .cogroup(dealt(anchors, "group", groups, "slice", slices).groupBy("slice", "group"))
        .applyInArrow(search, ", ".join(f"{name} long" for name in _FOUND))
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the closest rows of other labels within a range.

    Positives are the POSITIVES closest other rows of the anchor's label.  Their
    negatives score between LOWEST and HIGHEST percent of the positive's score;
    the NEGATIVES closest are returned, with rank from 1.  ``is_anchor`` is a
    condition on the column ``id``.

    Rows with a null id, label, vector or component, with a component that is
    not finite, or so long that scores might not fit 64 bits take no part.  Of
    rows that share an id, the one with the smallest label and vector does.
    Shorter vectors count as ending in zeros.  Ties go to the smaller id, also
    among equal vectors.  Other columns are ignored; an empty table gives no rows.
    """
    whole = stored(whole_vectors(rows, vec_id, vector, label), "vectors")
    anchors = whole.where(is_anchor)
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    closest = closest_rows(whole, anchors.withColumn("positives", none), POSITIVES)
    positives = closest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")
    )
    asked = stored(anchors.join(positives, "id"), "anchors")
    return closest_rows(whole, asked, NEGATIVES).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
