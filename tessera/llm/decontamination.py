"""Find documents that contain benchmark items, allowing for small edits.

An item may differ by one edit for every CHARS_PER_EDIT characters.  Cut into one
piece more than that, at least one piece of an edited copy is untouched, so exact
hits of the pieces find every candidate.  The text around a hit is then compared
with the whole item by Myers' bit-parallel edit distance.  Items too short for an
edit also stand within longer words, so they must occur as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: Characters of an item for each edit allowed; pieces are at least half as long.
CHARS_PER_EDIT = 20
#: Items searched in one pass over the documents.
ITEMS_PER_PASS = 20_000


def folded(text: str) -> str:
    """``text`` in lower case, with line breaks and tabs as spaces; positions stay."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def closest_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends.

    One machine operation on long integers handles a whole column of the
    distance table (Myers 1999): ``up`` and ``down`` have a bit for each row
    that is one more or one less than the row above it.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for i, c in enumerate(text):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if distance < best:
            best, end = distance, i + 1
    return best, end


def _edits_allowed(item: str) -> int:
    return len(item) // CHARS_PER_EDIT


def _splits_word(text: str, at: int) -> bool:
    """Whether position ``at`` lies within a word of ``text``."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, edits, start, end.

    ``docs`` has doc_id and text, ``items`` item_id and text.  One row per
    document and item, for the closest occurrence; positions count characters,
    end exclusive.  White space around an item does not count.  Null or blank items
    and null or empty texts match nothing; repeated rows repeat their matches.
    """
    usable = items.select("item_id", "text").where(F.length("text") > 0)
    passes = -(-usable.count() // ITEMS_PER_PASS)
    # Each pass takes a hash class of the items, so what reaches a task is bounded.
    classes = usable.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1))))
    found = [
        _find(docs, [(r.item_id, folded(r.text).strip()) for r in classes.where(F.col("pass") == n).collect()])
        for n in range(passes)
    ]
    return reduce(DataFrame.unionByName, found or [_find(docs.limit(0), [])])


def _find(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            if not item:
                continue
            parts = _edits_allowed(item) + 1
            cuts = [len(item) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[start:end], []).append((n, start))
        automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            automaton.add_word(piece, (len(piece), owners))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = folded(value.as_py() or "")
                for n, match in _matches(text, items, automaton if pieces else None).items():
                    rows.append((doc_id, items[n][0], *match))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            names = ["doc_id", "item_id", "edits", "start", "end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, edits long, start long, end long"
    )


def _matches(text: str, items: list[tuple[int, str]], automaton) -> dict[int, tuple[int, int, int]]:
    """The closest occurrence of each item in ``text``: item number → (edits, start, end)."""
    tried: set[tuple[int, int]] = set()
    best: dict[int, tuple[int, int, int]] = {}
    for last, (length, owners) in automaton.iter(text) if automaton else ():
        for n, offset in owners:
            item = items[n][1]
            edits = _edits_allowed(item)
            start = last + 1 - length - offset
            if (n, start) in tried or best.get(n, (1,))[0] == 0:
                continue
            if not edits:
                if not _splits_word(text, start) and not _splits_word(text, last + 1):
                    best[n] = (0, start, last + 1)
                continue
            tried.add((n, start))
            if start >= 0 and text.startswith(item, start):
                best[n] = (0, start, start + len(item))
                continue
            low = max(0, start - edits)
            distance, end = closest_match(item, text[low : start + len(item) + edits])
            if distance <= edits and distance < best.get(n, (edits + 1,))[0]:
                _, back = closest_match(item[::-1], text[low : low + end][::-1])
                best[n] = (distance, low + end - back, low + end)
    return best


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a ``benchmark`` item in ``documents``; clean documents have no row."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
