"""Combinatorial expansion against brute-force enumeration, with odd lists."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from tessera.operators import combinatorics as comb

LISTS = [(1, []), (2, [7]), (3, [1, 1, 2]), (4, [1, 2, 3]), (5, [None, 2, None]), (6, [3, 1, 3, 2])]


def _frame(spark):
    rows = LISTS + [(4, [1, 2, 3]), (9, None)]  # a repeated list and a NULL list
    return comb.one_per_key(spark.createDataFrame(rows, "list_id long, items array<int>"), "list_id", "items")


def _collect(df, no, val):
    return {(r.list_id, r[no]): tuple(r[val]) for r in df.collect()}


def test_multisets(spark):
    got = _collect(comb.multisets(_frame(spark), "list_id", "items", 2), "combo_no", "combo")
    want = {}
    for lid, items in LISTS:
        for no, c in enumerate(itertools.combinations_with_replacement(range(len(items)), 2), 1):
            want[(lid, no)] = tuple(items[p] for p in c)
    assert got == want
    zero = comb.multisets(_frame(spark), "list_id", "items", 0).collect()
    assert sorted((r.list_id, r.combo_no, tuple(r.combo)) for r in zero) == [
        (lid, 1, ()) for lid, _ in LISTS
    ]


def test_permutations(spark):
    got = _collect(comb.permutations(_frame(spark), "list_id", "items"), "perm_no", "perm")
    want = {}
    for lid, items in LISTS:
        for no, p in enumerate(itertools.permutations(range(len(items))), 1):
            want[(lid, no)] = tuple(items[i] for i in p)
    assert got == want


def test_sequences(spark):
    got = _collect(comb.sequences(_frame(spark), "list_id", "items"), "seq_no", "seq")
    want = {}
    for lid, items in LISTS:
        values = list(dict.fromkeys(items))
        no = 0
        for length in range(len(items) + 1):
            for s in sorted(itertools.product(range(len(values)), repeat=length), key=lambda s: (sorted(s), s)):
                no += 1
                want[(lid, no)] = tuple(values[i] for i in s)
    assert got == want
    first = [got[(4, i)] for i in range(1, 18)]
    assert first == [
        (), (1,), (2,), (3,), (1, 1), (1, 2), (2, 1), (1, 3), (3, 1), (2, 2), (2, 3), (3, 2), (3, 3),
        (1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1),
    ]
    assert sum(1 for k in got if k[0] == 3) == 15


def test_long_lists_are_expanded_in_blocks(spark, monkeypatch):
    """Thirteen items have 6,227,020,800 orderings, of which the first and the last of a block are known."""
    lists = spark.createDataFrame([(1, list(range(13)))], "list_id long, items array<int>")
    found = comb.permutations(lists, "list_id", "items").take(1)[0]
    number, rest, ordered = found.perm_no - 1, list(range(13)), []
    for place in range(12, -1, -1):
        digit, number = divmod(number, math.factorial(place))
        ordered.append(rest.pop(digit))
    assert found.perm == ordered
    blocks = comb._in_blocks(lists, "list_id", str(math.factorial(13)))
    assert blocks.count() == -(-math.factorial(13) // comb.BLOCK_ROWS)
    assert blocks.groupBy(F.spark_partition_id()).count().count() > 4
    whole = [comb.sequences(_frame(spark), "list_id", "items"), comb.permutations(_frame(spark), "list_id", "items")]
    expected = [sorted(df.collect(), key=lambda r: r[:2]) for df in whole]
    monkeypatch.setattr(comb, "BLOCK_ROWS", 5)
    parts = [comb.sequences(_frame(spark), "list_id", "items"), comb.permutations(_frame(spark), "list_id", "items")]
    assert [sorted(df.collect(), key=lambda r: r[:2]) for df in parts] == expected


def test_any_number_gives_its_sequence():
    whole = [tuple(s) for s in comb.ordered_sequences(5, 4)]
    assert len(whole) == sum(4**n for n in range(6))
    for skip in (0, 1, 5, 21, 400, 700, 1364):
        assert [tuple(s) for s in comb.ordered_sequences(5, 4, skip)] == whole[skip:]
