"""Find and remove passages that several documents share.

Texts are cut where a gear rolling hash over the last few words is lower than at
the words around.  Cuts depend only on nearby words, so a passage is cut alike
wherever it stands, whatever was inserted before it.  Such low points are never
next to each other and seldom far apart, so chunks are of similar length.  A few
common words can make one chunk equal by chance, so copies are told by the digests
of runs of chunks that are long enough for a passage.  Of the documents that have
a run, the one with the smallest doc_id keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.session import checkpointed, read_table

#: Words on either side above which a cut must be lowest; a chunk has 2 * REACH + 1 words on average.
REACH = 2
#: The fewest words in a row that must be copied to count as a passage.
MIN_WORDS = 20

_CHUNKS = "digest long, doc_id long, nth int, n_words int, start int, end int"


def chunk_ends(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a chunk ends after each word, from the hashes of the last four words of its text.

    Of equal hashes within reach only the first can end a chunk, so a word
    repeated many times in a row is one chunk.
    """
    counts = np.diff(bounds)
    nth = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    after = np.repeat(counts, counts) - nth - 1
    gear = words.copy()
    for back in range(1, 4):
        gear[back:] += (words[:-back] << np.uint64(16 * back)) * (nth[back:] >= back)
    ends = np.ones(len(words), bool)
    for away in range(1, REACH + 1):
        falls = gear[away:] < gear[:-away]
        ends[away:] &= falls | (nth[away:] < away)
        ends[:-away] &= ~falls | (after[:-away] < away)
    return ends


def shortest_runs(first: np.ndarray, last: np.ndarray, doc: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last chunk of every run that has ``min_words`` words, but not without one of its ends.

    Chunks are given by their first and last word and their text.  For each chunk
    there is the shortest run that begins with it and the shortest that ends with
    it, so together they cover every longer run up to both its ends.
    """
    chunk = np.arange(len(first))
    to = np.searchsorted(last, first + min_words - 1)
    begins = to < len(last)
    begins[begins] = doc[to[begins]] == doc[begins]
    since = np.searchsorted(first, last + 1 - min_words, side="right") - 1
    ends = (since >= 0) & (doc[since] == doc) & (to[since] != chunk)
    return np.concatenate([chunk[begins], since[ends]]), np.concatenate([to[begins], chunk[ends]])


def text_chunks(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Cut every text of ``docs`` (doc_id, text) into chunks of whole words.

    With ``min_words`` the rows are the overlapping runs of chunks that just have
    so many words.  Digests ignore the case of A-Z and the white space between
    words.  ``nth`` is the number of the first word; ``start`` and ``end`` count
    characters.  Null and blank texts have no chunk.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for row, end_row, data, offsets in hashing.text_slices(batch.column(1)):
                words, begins, bounds = hashing.word_hashes(data, offsets)
                if not len(words):
                    continue
                ends = chunk_ends(words, bounds)
                ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
                last = np.flatnonzero(ends)
                first = np.concatenate([[0], last[:-1] + 1])
                doc = np.searchsorted(bounds, first, side="right") - 1
                head, tail = shortest_runs(first, last, doc, min_words)
                digest = hashing.sequence_hashes(hashing.run_hashes(words, first), head, tail)
                first, last, doc = first[head], last[tail], doc[head]
                # Characters before a byte: all bytes but those that continue a character.
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                start = chars[begins[first]]
                following = np.append(begins, len(data))[last + 1]
                end = np.minimum(chars[following], chars[offsets[doc + 1]])
                base = chars[offsets[doc]]
                columns = [digest.view(np.int64), None, first - bounds[doc], last - first + 1, start - base, end - base]
                arrays = [pa.array(c.astype(np.int32)) if i > 1 else c for i, c in enumerate(columns)]
                arrays[0] = pa.array(columns[0])
                arrays[1] = doc_ids.take(pa.array(doc + row))
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _CHUNKS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _CHUNKS)


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` that also stand in other documents.

    One row per passage: doc_id, start and end (characters, end exclusive),
    n_words, first_doc_id (the smallest doc_id that has a part of at least
    ``min_words`` words of it) and repeats (false where this document is the one
    that keeps it).  Passages that repeat only within a document, or within rows
    of one doc_id, do not count.
    """
    runs = text_chunks(docs, min_words)
    owners = runs.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    # Stored, so that the join below can divide a digest that very many documents share.
    shared = checkpointed(owners.where("first_doc_id < last").drop("last"))
    earlier = F.when(F.col("first_doc_id") < F.col("doc_id"), F.col("first_doc_id"))

    def edge(at: Column, word: Column, step: int) -> Column:
        return F.struct(at.alias("at"), word.alias("word"), F.lit(step).alias("step"), earlier.alias("first"))

    begin = edge(F.col("start"), F.col("nth"), 1)
    end = edge(F.col("end"), F.col("nth") + F.col("n_words"), -1)
    edges = (
        runs.join(shared, "digest")
        .select("doc_id", F.inline(F.array(begin, end)))
        .groupBy("doc_id", "at")
        .agg(
            F.max("word").alias("word"),
            F.sum("step").alias("copied"),
            F.sum(F.when(F.col("first").isNotNull(), F.col("step")).otherwise(0)).alias("repeated"),
            F.min(F.when(F.col("step") > 0, F.col("first"))).alias("first"),
        )
    )
    # Between two edges a text is in some copied runs or in none; one that an earlier document has decides.
    order = Window.partitionBy("doc_id").orderBy("at")
    state = F.when(F.sum("repeated").over(order) > 0, 2).when(F.sum("copied").over(order) > 0, 1).otherwise(0)
    parts = (
        edges.withColumn("state", state)
        .withColumn("next_at", F.lead("at").over(order))
        .withColumn("next_word", F.lead("word").over(order))
        .withColumn("changes", (F.col("state") != F.lag("state", 1, 0).over(order)).cast("int"))
        .withColumn("passage", F.sum("changes").over(order))
    )
    return (
        parts.where("state > 0")
        .groupBy("doc_id", "passage", "state")
        .agg(
            F.min("at").alias("start"),
            F.max("next_at").alias("end"),
            (F.max("next_word") - F.min("word")).cast("long").alias("n_words"),
            F.min("first").alias("first"),
        )
        .select(
            "doc_id",
            "start",
            "end",
            "n_words",
            F.when(F.col("state") == 2, F.col("first")).otherwise(F.col("doc_id")).alias("first_doc_id"),
            (F.col("state") == 2).alias("repeats"),
        )
    )


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; the first copy stays."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        def rest(text, begin, end):
            if text is None or begin is None:
                return text
            spans = sorted(zip(begin, end, strict=True))
            kept, at = [], 0
            for a, b in spans:
                kept.append(text[at:a])
                at = max(at, b)
            return "".join([*kept, text[at:]])

        return pd.Series([rest(*x) for x in zip(texts, starts, ends, strict=True)], dtype=object)

    spans = (
        passages.where("repeats")
        .groupBy(F.col("doc_id").alias("_passage_doc"))
        .agg(F.collect_list(F.struct("start", "end")).alias("_passages"))
    )
    joined = docs.join(spans, F.col("doc_id") == F.col("_passage_doc"), "left")
    return joined.withColumn("text", cut("text", "_passages.start", "_passages.end")).select(*docs.columns)


def corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents of ``documents`` share; documents without any have no row."""
    return shared_passages(read_table(spark, data_dir, "documents"))
