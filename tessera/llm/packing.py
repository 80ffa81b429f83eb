"""Pack documents into training sequences of a fixed length with almost no padding.

Documents are cut at multiples of the sequence length; the rests are packed by
minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum search over the lengths left finds the pieces that fill it most
closely.  The search works on the number of pieces per length, at most one
entry per possible length, so its size does not depend on the corpus; how often
one filling can be repeated follows from the counts.  Pieces then find their
place by their rank among the pieces of equal length.
"""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tokenizers
from tessera.session import checkpointed, read_table

#: Tokens in a sequence, and the id that ends each document.
SEQUENCE = 4096
END_ID = 2
#: Texts encoded together.
_TEXTS = 200

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def encoded_pieces(docs: DataFrame, vocabulary: bytes | None = None, size: int = SEQUENCE) -> DataFrame:
    """Encode documents and cut them at multiples of ``size`` tokens.

    One row per piece: doc_id, start (the document's ids before it), length,
    CRC-32 of its ids as little-endian 32-bit values, and the document's
    tokens.  A null or empty text consists of the closing id alone.
    """
    vocabulary = vocabulary or tokenizers.vocabulary("word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers.WordEncoder(vocabulary)
        for batch in (b.slice(at, _TEXTS) for b in batches for at in range(0, b.num_rows, _TEXTS)):
            rows = []
            texts = batch.column(1).fill_null("").to_pylist()
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encoder.encode_all(texts), strict=True):
                ids = np.append(encoded, END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), crc32(piece.tobytes()), len(ids)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            names = [c.split()[0] for c in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


class Filling(NamedTuple):
    """``repeats`` sequences that each hold ``pieces``: (length, how many), longest first."""

    repeats: int
    pieces: list[tuple[int, int]]


def closest_filling(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The pieces whose lengths add up to the most that fits into ``room``.

    Bit s of ``sums`` says that some choice among the lengths tried so far adds
    up to s.  The sums before each length are kept, so the choice can be read
    back from the last one.
    """
    mask = (1 << room + 1) - 1
    sums, tried = 1, []
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        tried.append((length, sums))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            sums |= sums << length * step & mask
            left -= step
            step *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(tried):
        used = 0
        while not before >> total & 1:
            total -= length
            used += 1
        if used:
            chosen.append((length, used))
    return chosen[::-1]


def fill_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[Filling]:
    """Fill sequences of ``size`` until no piece is left; ``counts``: pieces per length."""
    left, fillings = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        rest = dict(closest_filling(left, size - longest))
        left[longest] += 1
        rest[longest] = rest.get(longest, 0) + 1
        repeats = min(left[n] // used for n, used in rest.items())
        for n, used in rest.items():
            left[n] -= used * repeats
            if not left[n]:
                del left[n]
        fillings.append(Filling(repeats, sorted(rest.items(), reverse=True)))
    return fillings


def pack(pieces: DataFrame, size: int = SEQUENCE, cells: int | None = None) -> DataFrame:
    """Give every piece (doc_id, start, length, ...) a sequence_id and an offset in it.

    Pieces of equal length are ranked within ``cells`` hash cells (default: the
    session's shuffle partitions), whose counts give each cell its first rank,
    so a length that many pieces share spreads over many tasks.  Pieces must be
    stored or checkpointed: they are read more than once.
    """
    cells = cells or int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(cells)))
    counts = dealt.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("cell")) - F.col("n")
    firsts = counts.select("length", "cell", before.alias("first_rank"))
    # At most one row per possible length.
    per_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places, next_rank, sequence = [], dict.fromkeys(per_length, 0), 0
    for repeats, chosen in fill_sequences(per_length, size):
        offset = 0
        for length, used in chosen:
            places.append((length, next_rank[length], used, sequence, offset))
            next_rank[length] += used * repeats
            offset += length * used
        sequence += repeats
    names = pieces.columns
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = table[np.searchsorted(key, length << 48 | rank, side="right") - 1]
            nth = rank - at[:, 1]
            where = {"sequence_id": at[:, 3] + nth // at[:, 2], "offset": at[:, 4] + nth % at[:, 2] * length}
            kept = {n: batch[n] for n in names}
            yield pa.RecordBatch.from_pydict(kept | {n: pa.array(v) for n, v in where.items()})

    order = Window.partitionBy("length", "cell").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("nth", F.row_number().over(order) - 1).join(firsts, ["length", "cell"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, (F.col("first_rank") + F.col("nth")).alias("rank")).mapInArrow(
        place, f"{schema}, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Encode, cut and pack ``docs`` (doc_id, text); one row per piece."""
    return pack(checkpointed(encoded_pieces(docs)))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
