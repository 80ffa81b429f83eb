"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``docs`` is
what the stage before has kept, read back from Parquet.  All but the last
return the columns of ``documents``, whatever they are called.  Stages drop
documents whole, and a document without a doc_id is dropped by the first stage,
as nothing could refer to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import decontamination, exact_dedup, near_duplicates, packing, quality
from tessera.llm.storage import stored
from tessera.session import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    ids = kept.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(ids, F.col("doc_id") == F.col("_kept_id"), "left_semi")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have a doc_id and whose doc_id is not in ``dropped``.

    The ids are stored first: where they are few, Spark sends them to all tasks and moves no text.
    """
    ids = stored(dropped.select(F.col("doc_id").alias("_dropped_id")), "dropped-ids")
    return docs.where("doc_id IS NOT NULL").join(ids, F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on ``labels``, rejects."""
    scored = quality.score_documents(docs, read_table(spark, data_dir, "labels"))
    return _only(docs, scored.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id; repeated rows become one."""
    digests = stored(docs.select("doc_id", exact_dedup.text_digest("text").alias("digest")), "digests")
    index = exact_dedup.build_index(exact_dedup.repeated_digests(digests))
    kept = _only(docs, exact_dedup.find_repeats(digests, index).where("kept"))
    if digests.count() == digests.select("doc_id").distinct().count():
        return kept
    # Rows that share a doc_id: of those with the same text, any one stays.
    same = Window.partitionBy("_row.doc_id", exact_dedup.text_digest("_row.text")).orderBy("_row.doc_id")
    rows = kept.select(F.struct("*").alias("_row")).withColumn("_nth", F.row_number().over(same))
    return rows.where("_nth = 1").select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    # Rows can share a doc_id; they stay if one of them leads its group.
    led = groups.groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
    return _without(docs, led.where("component_id < doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``, also with small edits."""
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    ids = found.select(F.col("doc_id").alias("_found_id")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_found_id"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences; one row per piece."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark items", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all STAGES to ``documents``, storing what each one keeps."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
