"""Score the quality of documents with a small set of learned rules.

Shallow trees are grown on statistics of labelled texts.  Every path in them is
a rule such as "few distinct words and much punctuation".  A logistic
regression with a lasso penalty gives most rules no weight; those that remain
become one Spark column expression, so scoring is part of the query plan.

Source, language and ids are not among the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.session import checkpointed, read_table

#: The most labelled documents a model is fitted on; a larger set is sampled by hash.
MAX_TRAINING_ROWS = 20_000
#: Documents with at least this score count as good.
THRESHOLD = 0.3
TREES, DEPTH, LASSO, SEED = 12, 4, 0.0005, 7
#: Words in a stretch; the worst stretch shows junk within a long good text.
STRETCH = 40

STATISTICS = [
    "words",
    "word_length",
    "capitals",
    "digits",
    "marks",
    "non_ascii",
    "line_breaks",
    "distinct_words",
    "doubled_words",
    "capitals_worst",
    "marks_worst",
    "repeats_worst",
]

_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
_KIND[128:] = 4
_KIND[10] = 5


def _text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; shares are per byte or per word, 0 for a blank text."""
    words, begins, bounds = hashing.word_hashes(data, offsets)
    texts, sizes, counts = len(offsets) - 1, np.diff(offsets), np.diff(bounds)
    out = np.zeros((texts, len(STATISTICS)))
    kinds = _KIND[data]
    doc = np.repeat(np.arange(texts), sizes)
    per_kind = np.bincount(doc * 6 + kinds, minlength=texts * 6).reshape(texts, 6)
    some, many = np.maximum(sizes, 1), np.maximum(counts, 1)
    out[:, 0] = counts
    out[:, 1] = sizes / many
    for column, kind in enumerate(range(1, 6), 2):
        out[:, column] = per_kind[:, kind] / some
    if not len(words):
        return out
    word_doc = np.repeat(np.arange(texts), counts)
    order = np.lexsort((words, word_doc))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (word_doc[order][1:] != word_doc[order][:-1])
    out[:, 7] = np.bincount(word_doc[order][new], minlength=texts) / many
    doubled = np.zeros(len(words), bool)
    doubled[1:] = (words[1:] == words[:-1]) & (word_doc[1:] == word_doc[:-1])
    out[:, 8] = np.bincount(word_doc, weights=doubled, minlength=texts) / many
    # Stretches of words, the last of a text possibly shorter.
    nth = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    first = np.flatnonzero(nth % STRETCH == 0)
    stretch_doc = word_doc[first]
    length = np.diff(np.append(first, len(words)))
    size = np.diff(np.append(begins[first], len(data)))
    for column, kind in ((9, 1), (10, 3)):
        share = np.add.reduceat(kinds == kind, begins[first], dtype=np.int64) / size
        np.maximum.at(out[:, column], stretch_doc, share * (length >= STRETCH // 2))
    again = np.ones(len(words), bool)
    again[order[new]] = False
    share = np.add.reduceat(again, first, dtype=np.int64) / length
    np.maximum.at(out[:, 11], stretch_doc, share * (length >= STRETCH // 2))
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the STATISTICS of every text; null counts as empty."""
    schema = ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in hashing.text_slices(batch.column(1)):
                found = _text_statistics(data, offsets)
                columns = [batch.column(0).slice(row, end - row), *(pa.array(c) for c in found.T)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


class Condition(NamedTuple):
    statistic: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.value if self.above else F.col(self.statistic) <= self.value


Rule = tuple[Condition, ...]


class RuleModel(NamedTuple):
    """Weighted rules; a document's score is the logistic function of those that hold."""

    base: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        total = reduce(
            lambda sum_, rule: sum_ + F.when(_holds(rule[0]), rule[1]).otherwise(0.0),
            self.rules,
            F.lit(self.base),
        )
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule])


def tree_rules(description: str) -> list[Rule]:
    """All paths from a root, as rules, in the text that describes a forest."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent = len(found[1])
            path = [p for p in path if p[0] < indent]
            path.append((indent, Condition(STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules[tuple(sorted({p[1] for p in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(examples: DataFrame) -> RuleModel:
    """Learn a model from ``examples``: the STATISTICS and ``label`` (0 or 1).

    With no example every score is 0.5; with one label, its share decides.
    """
    seen = examples.agg(F.count("label").alias("n"), F.avg("label").alias("share")).first()
    if not seen["n"] or seen["share"] in (0, 1):
        share = 0.5 if not seen["n"] else min(max(seen["share"], 0.001), 0.999)
        return RuleModel(float(np.log(share / (1 - share))), [])
    examples = examples.withColumn("label", F.col("label").cast("double"))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=SEED)
    rules = tree_rules(forest.fit(vectors.select("features", "label")).toDebugString)
    flags = F.array(*(_holds(r).cast("double") for r in rules))
    # Documents that obey the same rules are one weighted example.
    alike = examples.select("label", flags.alias("held")).groupBy("label", "held").count().coalesce(1)
    weighted = alike.select("label", array_to_vector("held").alias("features"), F.col("count").cast("double"))
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60, weightCol="count"
    )
    fitted = lasso.fit(checkpointed(weighted))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), [(r, float(w)) for r, w in zip(rules, weights, strict=True) if w])


def training_rows(statistics: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Statistics of labelled documents, at most MAX_TRAINING_ROWS of them, in one partition."""
    wanted = labels.select("doc_id", F.col(label).alias("label")).where("label is not null")
    order = F.xxhash64("doc_id")
    return statistics.join(wanted, "doc_id").orderBy(order, "label").limit(MAX_TRAINING_ROWS)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept out of training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted.

    The model learns from ``labels`` (doc_id and the label column) of documents
    that are not held out.  Null and empty texts are scored by their statistics,
    which are all 0; repeated rows get equal scores.
    """
    statistics = checkpointed(text_statistics(docs))
    known = labels.where(~held_out("doc_id"))
    model = fit_rules(checkpointed(training_rows(statistics, known, label)))
    return statistics.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), model.score().alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all of ``documents`` for quality, as learned from ``labels``."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
