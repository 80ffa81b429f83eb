"""Combinatorial expansion of array columns: multisets, permutations and sequences.

The results of a list are numbered, and any number gives its result directly:
multiset ranks by the hockey-stick identity, permutations as factorial-base
(Lehmer) numbers, and sequences by counting those that come before.  A list with
very many results is therefore expanded in blocks of numbers by many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement, islice
from math import factorial, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Results of one list that a task expands in a row.
BLOCK_ROWS = 1 << 16


def _in_blocks(lists: DataFrame, key: str, total: str) -> DataFrame:
    """Add ``_first``, the first of each block of the numbers from 0 to ``total`` - 1, and deal the blocks out."""
    n = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = F.expr(f"sequence(CAST(0 AS BIGINT), {total} - 1, CAST({BLOCK_ROWS} AS BIGINT))")
    # A given number of partitions, as small ones would be merged again.
    return lists.withColumn("_first", F.explode(firsts)).repartition(n, key, "_first")


def _binomial_sql(m: str, s: int) -> str:
    """SQL for C(m, s) with ``m`` a LONG expression >= 0 and constant ``s`` >= 0.

    Built by C(m - s + t, t) = C(m - s + t - 1, t - 1) * (m - s + t) / t, where
    every division is exact; factors reach 0 when m < s, giving 0.
    """
    acc = "CAST(1 AS BIGINT)"
    for t in range(1, s + 1):
        acc = f"((({acc}) * (({m}) - {s - t})) div {t})"
    return acc


def one_per_key(df: DataFrame, key: str, items_col: str) -> DataFrame:
    """One row per ``key`` (copies share the key) with a non-NULL array."""
    return df.dropDuplicates([key]).where(F.col(items_col).isNotNull())


def multisets(df: DataFrame, key: str, items_col: str, k: int) -> DataFrame:
    """All size-``k`` non-decreasing position sequences of each array, as value lists.

    Adds ``combo_no`` (1-based, lexicographic in positions) and ``combo``.  An
    empty array gives no rows for k >= 1; k = 0 gives one empty combination.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    n = "CAST(size(_items) AS BIGINT)"
    rows = df.select(F.col(key), F.col(items_col).alias("_items")).withColumn(
        "_pos", F.expr("CAST(array() AS ARRAY<BIGINT>)")
    )
    for _ in range(k):
        start = "coalesce(try_element_at(_pos, -1), 0)"
        nxt = F.expr(f"IF({n} > {start}, sequence({start}, {n} - 1), CAST(array() AS ARRAY<BIGINT>))")
        rows = rows.withColumn("_p", F.explode(nxt)).withColumn(
            "_pos", F.concat(F.col("_pos"), F.array(F.col("_p")))
        ).drop("_p")
    # rank = 1 + sum_j [C(n - a_j + r, r + 1) - C(n - b_j + r, r + 1)], r = k - j,
    # a_j the previous position (0 first) and b_j the chosen one.
    terms = []
    for j in range(1, k + 1):
        r = k - j
        a = "0" if j == 1 else f"_pos[{j - 2}]"
        b = f"_pos[{j - 1}]"
        terms.append(
            f"({_binomial_sql(f'{n} - {a} + {r}', r + 1)} - {_binomial_sql(f'{n} - {b} + {r}', r + 1)})"
        )
    rank = " + ".join(["1", *terms])
    return rows.select(
        F.col(key),
        F.expr(rank).cast("long").alias("combo_no"),
        F.expr("transform(_pos, p -> _items[p])").alias("combo"),
    )


def permutations(df: DataFrame, key: str, items_col: str) -> DataFrame:
    """Every ordering of each array's positions, as value lists.

    Adds ``perm_no`` (1-based, lexicographic in positions) and ``perm``.  The
    rank r runs over 0 .. n! - 1 and is decoded as a factorial-base number: at
    step i the digit (r div (n-1-i)!) mod (n - i) picks among the positions not
    yet used.  An empty array gives one empty permutation.
    """
    n = "CAST(size(_items) AS BIGINT)"

    def fact(x: str) -> str:
        return f"aggregate(sequence(1, greatest({x}, 1)), CAST(1 AS BIGINT), (acc, t) -> acc * t)"

    positions = f"IF({n} > 0, sequence(CAST(0 AS BIGINT), {n} - 1), CAST(array() AS ARRAY<BIGINT>))"
    # (n-1-i)! for each step i, computed once per list before the ranks are exploded
    rows = (
        df.select(F.col(key), F.col(items_col).alias("_items"))
        .withColumn("_weights", F.expr(f"transform({positions}, i -> {fact(f'{n} - 1 - i')})"))
        .withColumn("_total", F.expr(fact(n)))
    )
    rows = _in_blocks(rows, key, "_total").withColumn(
        "_r", F.explode(F.expr(f"sequence(_first, least(_first + {BLOCK_ROWS}, _total) - 1)"))
    )
    decode = f"""
    aggregate(
      {positions},
      named_struct('left', {positions}, 'out', CAST(array() AS ARRAY<BIGINT>)),
      (st, i) -> named_struct(
        'left', array_remove(st.left, st.left[CAST((_r div _weights[i]) % ({n} - i) AS INT)]),
        'out', concat(st.out, array(st.left[CAST((_r div _weights[i]) % ({n} - i) AS INT)]))),
      st -> st.out)
    """
    return rows.select(
        F.col(key),
        (F.col("_r") + 1).alias("perm_no"),
        F.expr(f"transform({decode}, p -> _items[p])").alias("perm"),
    )


def arrangements(values: list[int], skip: int = 0) -> Iterator[list[int]]:
    """The distinct orderings of ``values`` in lexicographic order, without the first ``skip``."""
    left, now = Counter(values), []
    while len(now) < len(values):
        for value in sorted(+left):
            rest = left - Counter([value])
            ways = factorial(rest.total()) // prod(map(factorial, rest.values()))
            if skip < ways:
                now.append(value)
                left = rest
                break
            skip -= ways
    while True:
        yield now
        # The next one raises the last place that a larger value follows, and sorts the rest.
        at = len(now) - 2
        while at >= 0 and now[at] >= now[at + 1]:
            at -= 1
        if at < 0:
            return
        tail = now[:at:-1]
        swap = next(i for i, v in enumerate(tail) if v > now[at])
        tail[swap], raised = now[at], tail[swap]
        now = [*now[:at], raised, *tail]


def ordered_sequences(longest: int, values: int, skip: int = 0) -> Iterator[list[int]]:
    """All sequences of 0 to ``longest`` of the numbers below ``values``, without the first ``skip``.

    They are ordered by length, then by their sorted numbers, then by the numbers themselves.
    """
    for length in range(longest + 1):
        if skip >= values**length:
            skip -= values**length
            continue
        for chosen in combinations_with_replacement(range(values), length):
            ways = factorial(length) // prod(map(factorial, Counter(chosen).values()))
            if skip >= ways:
                skip -= ways
                continue
            yield from arrangements(list(chosen), skip)
            skip = 0


def sequences(df: DataFrame, key: str, items_col: str) -> DataFrame:
    """Every sequence of length 0 .. n over each array's d distinct values (NULL counts
    as a value), sum of d^L rows, numbered by length, then sorted value numbers, then
    the value numbers themselves (values numbered by first appearance).

    Adds ``seq_no`` and ``seq``.
    """
    total = "aggregate(_items, named_struct('all', 1L, 'same', 1L), (t, x) -> named_struct('all', t.all + t.same * size(_values), 'same', t.same * size(_values)), t -> t.all)"
    lists = df.select(key, F.col(items_col).alias("_items"), F.array_distinct(items_col).alias("_values"))
    blocks = _in_blocks(lists, key, total).select(key, "_values", F.size("_items").alias("_n"), "_first")
    schema = T.StructType([df.schema[key], T.StructField("seq_no", T.LongType()), T.StructField("seq", df.schema[items_col].dataType)])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = batch.schema.types
            for owner, values, longest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                numbers = islice(ordered_sequences(longest, len(values), first), BLOCK_ROWS)
                found = [[values[i] for i in sequence] for sequence in numbers]
                columns = [pa.array([owner] * len(found), types[0]), pa.array(range(first + 1, first + len(found) + 1)), pa.array(found, types[1])]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return blocks.mapInArrow(expand, schema)
