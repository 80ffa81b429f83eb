"""Jobs over item lists (``item_lists``): combinatorial expansion of every list.

Each list_id counts once (its rows are copies) and NULL lists give no rows;
NULL elements are kept as values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import combinatorics as comb
from tessera.session import read_table


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return comb.one_per_key(read_table(spark, data_dir, "item_lists"), "list_id", "items")


def multisets(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Size-k combinations with repetition of each list's positions, as value lists."""
    return comb.multisets(_lists(spark, data_dir), "list_id", "items", k)


def permutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordering of each list's elements by position."""
    return comb.permutations(_lists(spark, data_dir), "list_id", "items")


def sequence_enumeration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sequence of each list's distinct values of length 0 to the list's length."""
    return comb.sequences(_lists(spark, data_dir), "list_id", "items")
