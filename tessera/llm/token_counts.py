"""How many tokens a corpus holds under every context limit.

Documents are counted by encoded length.  Sums over that histogram from the
long end answer every question about a limit exactly: how many documents
reach it, how many tokens they hold, and how many tokens remain when each
document is cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tokenizers
from tessera.session import checkpointed, read_table

#: Lengths that share one running sum; only totals of such blocks meet in one task.
_BLOCK = 256


def length_histogram(texts: DataFrame, text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Number of documents per encoded length: (n_tokens, n_docs).

    ``ranks`` is the content of a byte-level rank file (default: the 50k one in
    TOKENIZER_DIR).  Null and empty texts have length 0; an empty table gives
    no rows.  Other columns are ignored.
    """
    ranks = ranks or tokenizers.vocabulary("byte_bpe_50k.tiktoken")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = tokenizers.byte_length_counter(ranks)
        for batch in batches:
            column = batch.column(0).fill_null("")
            found = [n for at in range(0, len(column), 256) for n in lengths(column[at : at + 256].to_pylist())]
            values, docs = np.unique(np.array(found, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(docs)], ["n_tokens", "n_docs"])

    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at each length that occurs.

    Adds, per length L: documents and tokens in documents of at least L
    tokens, the share of documents of at most L tokens (the quantile L
    stands at), and the tokens kept and lost when documents are cut at L.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    cells = histogram.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        cells.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
        .withColumn("docs_above", F.coalesce(F.sum("docs").over(longer), F.lit(0)))
        .withColumn("tokens_above", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .withColumn("all_docs", F.sum("docs").over(Window.partitionBy()))
        .withColumn("all_tokens", F.sum("tokens").over(Window.partitionBy()))
        .drop("docs", "tokens")
    )
    here = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    summed = (
        cells.join(blocks, "block")
        .withColumn("docs_at_least", F.col("docs_above") + F.sum("n_docs").over(here))
        .withColumn("tokens_at_least", F.col("tokens_above") + F.sum(tokens).over(here))
    )
    kept = F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")
    return summed.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
        kept.alias("tokens_kept"),
        (F.col("all_tokens") - kept).alias("tokens_lost"),
    )


def tokens_kept_at(limits: DataFrame, limit: int) -> DataFrame:
    """Tokens kept when every document is cut at ``limit``, whether or not that length occurs.

    ``limits`` comes from :func:`context_limits`; one row (tokens_kept), with
    null for an empty corpus.
    """
    beyond = F.when(F.col("n_tokens") >= limit, F.struct("n_tokens", "tokens_kept", "docs_at_least"))
    whole = F.max(F.struct("n_tokens", "tokens_kept"))
    return limits.agg(F.min(beyond).alias("next"), whole.alias("last")).select(
        F.coalesce(
            F.col("next.tokens_kept") - (F.col("next.n_tokens") - limit) * F.col("next.docs_at_least"),
            F.col("last.tokens_kept"),
        ).alias("tokens_kept")
    )


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token totals of ``documents`` for every context limit."""
    # Stored, as the sums read the small histogram twice.
    return context_limits(checkpointed(length_histogram(read_table(spark, data_dir, "documents"))))
