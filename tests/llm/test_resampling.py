"""Draws of documents that resemble a target, against a plain single-process version."""

from __future__ import annotations

import math
import re
from binascii import crc32
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def buckets(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [crc32(w.encode()) % 10000 for w in WORD.findall(lower)]


def expected(rows, target, percent):
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], target))
    whole, wanted = sum(s.values()) + 10000, sum(t.values()) + 10000
    out = {}
    for doc_id, text in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * wanted))) for b in found)
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, weight + noise, None]
    pool = sorted((-r[2], i) for i, r in out.items() if r[0] >= 20)
    for rank, (_, i) in enumerate(pool[: percent * len(pool) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("percent", [0, 37, 100])
def test_draw_equals_a_plain_version(spark, docs, texts, monkeypatch, percent):
    monkeypatch.setattr(resampling, "THRESHOLDS", 15)
    target = [texts[3][1], texts[25][1], None, "Digits 12 and É stay, C-3PO is two"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == expected(texts, target, percent)


def test_ties_go_to_smaller_ids(spark):
    ids = [5, -3, 9, 2**62, -(2**63), 2**63 - 1, 0, 7]
    rows = spark.createDataFrame([(i, 50, 10 if i != 7 else 11) for i in ids], "doc_id long, n_features long, score long")
    for wanted in (1, 5, 8):
        drawn = resampling.draw_highest(rows, F.col("n_features") > 1, wanted).where("rank is not null")
        assert [r.doc_id for r in drawn.orderBy("rank").collect()] == [7, *sorted(set(ids) - {7})][:wanted]


def test_odd_rows(spark, no_docs):
    text = "one two three four " * 6
    rows = spark.createDataFrame([(1, text)] * 5 + [(None, text), (2, None)], "doc_id long, text string")
    found = resampling.resample(rows, no_docs, 50).collect()
    assert len(found) == 7 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert [r.score for r in found if r.doc_id is None] == [None]
    assert resampling.resample(no_docs, rows).count() == 0


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "ab  cde " * 50 + "x" * 40 + " y"
    whole = resampling._WordBuckets().of_text(text).tolist()
    monkeypatch.setattr("tessera.llm.text_blocks.BLOCK", 10)
    assert resampling._WordBuckets().of_text(text).tolist() == whole == buckets(text)
