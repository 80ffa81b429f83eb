"""Name the language of every stretch of a text, and of the text as a whole.

A word's script narrows down the languages it can belong to.  Within these, it
scores by how often its runs of letters occur in words of each language.  The
Viterbi algorithm then labels all words of a text so that their scores, less a
penalty for every switch of language, add up to the most.  A single foreign
word thus changes nothing, while a foreign sentence gets a span of its own.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_blocks import blocks
from tessera.session import read_table

#: What a switch of language costs, in natural logarithms of probability.
SWITCH = 15.0
#: A language is a candidate for words of a script that makes up at least this share of its words.
SCRIPT_SHARE = 0.01
#: The language of texts without a letter.
UNKNOWN = "und"
#: Characters times languages that a task labels at once; a longer text forms a group of its own.
GROUP = 32 << 20

#: Characters in a run, and the number of hashed cells that count runs.
_RUN, _CELLS = 4, 1 << 16
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: First code point of each range of Unicode blocks, and the script that its letters belong to.
SCRIPT_RANGES = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "devanagari"),
    (0x0980, "bengali"),
    (0x0A00, "other indic"),
    (0x0E00, "thai"),
    (0x0E80, "other asian"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
]
_SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_STARTS = np.array([first for first, _ in SCRIPT_RANGES])
_RANGE_SCRIPT = np.array([_SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


@cache
def _kinds() -> np.ndarray:
    """For every code point: 1 for a letter, 2 for a mark on one, else 0."""
    points = [chr(p) for p in range(sys.maxunicode + 1)]
    return np.fromiter((1 if c.isalpha() else 2 * (category(c)[0] == "M") for c in points), np.uint8, len(points))


class Words(NamedTuple):
    """The words of a text: runs of letters and their marks."""

    starts: np.ndarray  # position of each word's first character
    sizes: np.ndarray  # characters in it
    scripts: np.ndarray
    cells: np.ndarray  # the cells of all words' runs of characters
    first_cells: np.ndarray  # where those of each word begin


def find_words(text: str) -> Words:
    """Cut ``text`` into words and hash every run of up to _RUN characters of each into a cell.

    The blanks around a word count as part of it, so its beginning and end have cells too.
    """
    # Of all characters only this one grows when lower-cased.
    lower = text.replace("\u0130", "i").lower() + "\n"
    codes = np.frombuffer(lower.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    edges = np.flatnonzero(np.diff(kinds > 0, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    if len(starts):
        lettered = np.add.reduceat(kinds == 1, starts, dtype=np.int64) > 0
        starts, stops = starts[lettered], stops[lettered]
    sizes = stops - starts
    # Each word's characters and the blank after it.
    first = np.cumsum(sizes + 1) - sizes - 1
    at = np.repeat(starts - first, sizes + 1) + np.arange(int((sizes + 1).sum()))
    own = codes[at]
    own[first + sizes] = 0
    keys, reach = own * _FACTORS[0], np.ones(len(own), bool)
    for back in range(1, _RUN):
        # A blank ends the word before, which must not count.
        keys[back:] += own[:-back] * reach[back:] * _FACTORS[back]
        reach[back:] &= own[:-back] != 0
    scripts = _RANGE_SCRIPT[np.searchsorted(_STARTS, codes[starts], side="right") - 1]
    return Words(starts, sizes, scripts, (keys ^ keys >> np.uint32(15)) * _FACTORS[0] >> np.uint32(16), first)


class LanguageModel(NamedTuple):
    """Learned languages, their scores for every cell, and which of them use each script."""

    languages: list[str]
    scores: np.ndarray  # language x cell: log probability
    candidates: np.ndarray  # script x language: True where words of the script can be of the language

    def score_words(self, words: Words) -> np.ndarray:
        """How well each word fits each language: a row per word, 0 for the best one."""
        out = np.stack([np.add.reduceat(row[words.cells], words.first_cells) for row in self.scores], axis=1)
        out[~self.candidates[words.scripts]] = -np.inf
        return out - out.max(axis=1, keepdims=True)


def learn_languages(texts: DataFrame) -> LanguageModel:
    """Count the words of all ``texts`` (text, lang) by language.

    Null texts and languages teach nothing.  The model that comes back holds a
    fixed number of cells for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_CELLS + len(_SCRIPTS), np.int64))
        for batch in batches:
            by_language = defaultdict(list)
            for text, lang in zip(*batch.columns, strict=True):
                by_language[lang.as_py()].append(text.as_py())
            for lang, texts in by_language.items():
                for block in blocks(" ".join(texts), " "):
                    words = find_words(block)
                    totals[lang][:_CELLS] += np.bincount(words.cells, minlength=_CELLS)
                    totals[lang][_CELLS:] += np.bincount(words.scripts, minlength=len(_SCRIPTS))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "cell", "n"])

    known = texts.select("text", "lang").where("text is not null and lang is not null")
    counted = known.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((len(languages), _CELLS + len(_SCRIPTS)))
    rows = np.searchsorted(np.array(languages, object), np.array(found["lang"].to_pylist(), object))
    counts[rows, found["cell"].to_numpy()] = found["n"].to_numpy()
    runs, scripts = counts[:, :_CELLS] + 0.5, counts[:, _CELLS:]
    scores = np.log(runs / runs.sum(axis=1, keepdims=True)).astype(np.float32)
    used = (scripts > 0) & (scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))
    # Words of a script that no language uses can belong to any.
    return LanguageModel(languages, scores, (used | ~used.any(axis=0)).T)


def label_words(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word, for all texts at once.

    ``scores`` has a row per word, text after text, and ``bounds`` each text's
    first word and the end.  Texts take each step together, the longest first,
    so that those still going are a prefix.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, counts = bounds[:-1][order], counts[order]
    going = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    state = np.zeros((len(counts), scores.shape[1]), np.float32)
    switched = np.zeros((len(scores), scores.shape[1]), bool)
    best = np.zeros(len(scores), np.int32)  # the best language of the word before
    for step, texts in enumerate(going):
        at, now = first[:texts] + step, state[:texts]
        best[at] = now.argmax(axis=1)
        now -= now.max(axis=1, keepdims=True)
        switched[at] = now < -switch
        np.maximum(now, -switch, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), np.int32)
    last = state.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        at = first[: going[step]] + step
        label = last[: going[step]]
        labels[at] = label
        last[: going[step]] = np.where(switched[at, label], best[at], label)
    return labels


def _groups(column: pa.Array, size: int) -> Iterator[list[str]]:
    """Consecutive texts, null as empty, in groups of about ``size`` characters."""
    group, length = [], 0
    for value in column:
        text = value.as_py() or ""
        if group and length + len(text) > size:
            yield group
            group, length = [], 0
        group.append(text)
        length += len(text)
    if group:
        yield group


_FOUND = "doc_id long, language string, score double, spans array<struct<language:string,start:int,end:int>>"
_SPAN = pa.list_(pa.struct([("language", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def label_group(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text.

    Spans reach from one's first word to the next one's and together cover the text.
    """
    starts, sizes, scores, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
    for block in blocks(" ".join(texts), " "):
        words = find_words(block)
        if len(words.starts) and model.languages:
            starts.append(words.starts + at)
            sizes.append(words.sizes)
            scores.append(model.score_words(words))
        at += len(block)
    if not scores:
        yield from ((UNKNOWN, 0.0, []) for _ in texts)
        return
    start, size = np.concatenate(starts), np.concatenate(sizes)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(start, text_starts)
    labels = label_words(np.concatenate(scores), bounds)
    for text, offset, first, end in zip(texts, text_starts, bounds, bounds[1:], strict=False):
        if first == end:
            yield UNKNOWN, 0.0, []
            continue
        own = labels[first:end]
        share = np.bincount(own, weights=size[first:end]) / size[first:end].sum()
        main = int(share.argmax())
        changes = np.flatnonzero(np.diff(own)) + 1
        edges = [0, *(start[first + changes] - offset).tolist(), len(text)]
        names = [model.languages[label] for label in own[[0, *changes]]]
        spans = [dict(zip(("language", "start", "end"), s, strict=True)) for s in zip(names, edges, edges[1:], strict=False)]
        yield model.languages[main], float(share[main]), spans


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every row of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, the language with the most letters, its share of the
    letters as score, and spans: language, start and end (exclusive) in
    characters.  Null texts and texts without a letter are of language ``und``
    with score 0 and no spans, as are all texts if the model knows no language.
    Between languages with equally many letters the first by name wins.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _groups(batch.column(1), GROUP // max(len(model.languages), 1)):
                languages, scores, spans = zip(*label_group(texts, model), strict=True)
                columns = [batch.column(0).slice(at, len(texts)), pa.array(languages), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(spans, _SPAN)], ["doc_id", "language", "score", "spans"]
                )
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, _FOUND)


def held_out(doc_id: str) -> Column:
    """Whether a document teaches nothing: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all of ``documents``, as learned from the ``lang`` of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = label_languages(docs, learn_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans")
