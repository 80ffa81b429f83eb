"""Small document tables for the corpus operators.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, bucket string, digest string, n int, component string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeginorst") for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, blank, short and long texts."""
    rows: list[tuple[int, str | None]] = [(i, prose(i, 30 + 17 * i)) for i in range(12)]
    rows += [(20, rows[3][1]), (21, rows[3][1]), (22, rows[4][1].upper())]
    near = rows[9][1].split()
    rows += [(30 + k, " ".join([*near[k:], *prose(500 + k, k).split()])) for k in range(1, 12)]
    passage = prose(900, 60)
    rows += [(50 + k, f"{prose(600 + k, 90)} {passage}\n{prose(700 + k, 40)}") for k in range(3)]
    rows += [(60, None), (61, ""), (62, None), (63, " \n "), (64, "One"), (65, "one"), (66, "one two")]
    rows += [(70, "y" * 50_000), (71, prose(71, 30_000)), (72, "é日 ñ 🙂 " * 9)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """``texts`` with further columns whose names operators use themselves."""
    rows = [(i, t, "x", None, 1, "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
