"""Draw the documents that resemble a target corpus most, with seeded chance.

Words are counted in hashed buckets over the whole corpus and over the target
texts.  A word's gain is the logarithm of how much more often its bucket occurs
in the target; a document weighs the sum of its words' gains.  Seeded Gumbel
noise turns the highest weights into a random draw without replacement.

The draw needs no sort of the corpus.  Scores are stored once, and exact counts
of the rows above a few thresholds close in on the score, and among equal
scores on the doc_id, at which the draw ends.  Only drawn rows are then ordered.
"""

from __future__ import annotations

import math
from binascii import crc32
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.text_blocks import blocks
from tessera.operators.ordering import dense_row_number
from tessera.session import read_table

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
PERCENT, SEED = 10, 2024
#: Thresholds that one counting job tries; each job narrows the range to one part between two of them.
THRESHOLDS = 63
#: Distinct words whose buckets a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

# A-Z as a-z; every other byte that is no digit, letter or part of a non-ASCII character as a blank.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _WordBuckets(dict):
    """The bucket of each word, by the CRC-32 of its UTF-8 bytes."""

    def __missing__(self, word: bytes) -> int:
        self[word] = bucket = crc32(word) % BUCKETS
        return bucket

    def of_text(self, text: str) -> np.ndarray:
        found = []
        for block in blocks(text.encode().translate(_FOLD), b" "):
            words = block.split()
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            if len(self) > REMEMBERED_WORDS:
                self.clear()
        return np.concatenate(found)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all ``texts`` (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _WordBuckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    np.add.at(total, buckets.of_text(text.as_py()), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, with one word added to every bucket on both sides."""
    whole, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * whole / ((s + 1.0) * wanted) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features (words) and weight of every row; texts without words weigh 0."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _WordBuckets()
        for batch in batches:
            found = (buckets.of_text(t.as_py() or "") for t in batch.column(1))
            sums = np.array([(len(b), gains[b].sum()) for b in found], np.int64).reshape(-1, 2)
            columns = [batch.column(0), pa.array(sums[:, 0]), pa.array(sums[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(measure, "doc_id long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def cutoff(rows: DataFrame, value: Column, wanted: int) -> int:
    """The largest number that the ``value`` of at least ``wanted`` rows reaches.

    ``rows`` should be stored, as each counting job reads them, and must have
    at least ``wanted`` rows, of which there is at least one.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        parts = min(THRESHOLDS + 1, high - low + 1)
        tried = [low + (high - low + 1) * k // parts for k in range(1, parts)]
        reached = rows.agg(*(F.count_if(value >= t) for t in tried)).first()
        enough = sum(n >= wanted for n in reached)
        low, high = [low, *tried][enough], [*tried, high + 1][enough] - 1
    return low


def draw_highest(scored: DataFrame, eligible: Column, wanted: int) -> DataFrame:
    """Add ``rank``: 1 to ``wanted`` for the eligible rows with the highest scores, else null.

    Ties go to the smaller doc_id.  ``scored`` should be stored.
    """
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    pool = scored.where(eligible)
    last = cutoff(pool, F.col("score"), wanted)
    above = pool.where(F.col("score") > last).count()
    # The complement falls as the id grows, over the whole range of ids.
    last_id = ~cutoff(pool.where(F.col("score") == last), F.bitwise_not("doc_id"), wanted - above)
    beyond = (F.col("score") > last) | ((F.col("score") == last) & (F.col("doc_id") <= last_id))
    drawn = F.coalesce(eligible & beyond, F.lit(False))
    ordered = dense_row_number(scored.where(drawn).withColumn("_down", -F.col("score")), ["_down", "doc_id"], "rank")
    # Rows that share a doc_id and a score can reach past the end of the draw.
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1).alias("rank")
    return ordered.select(*scored.columns, rank).unionByName(
        scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, those most like ``target`` being likeliest.

    ``docs`` has doc_id and text, ``target`` has text; other columns are
    ignored.  Returns every row's doc_id, n_features, weight, score and rank
    (null where not drawn).  Null and empty texts have no words and weight 0.
    Rows without a doc_id have no score and are never drawn.  Repeated rows
    count, weigh and rank as rows of their own.  With an empty target, words
    that are rare in the corpus gain.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = stored(scored, "resampling-scores")
    eligible = (F.col("n_features") >= MIN_WORDS) & F.col("score").isNotNull()
    return draw_highest(scored, eligible, percent * scored.where(eligible).count() // 100)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of ``documents``, favouring texts that resemble ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
