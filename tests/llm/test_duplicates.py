"""Exact and near duplicates against plain Python, and shared passages."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tessera.llm import exact_dedup, hashing, repeated_passages
from tests.conftest import duckdb_rows, rows_of


def shingles(text: str | None) -> frozenset:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_groups(texts) -> dict[int, tuple[int, int]]:
    """doc_id → (set size, component) from all pairs."""
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_are_dropped_without_moving_texts(spark, docs, texts, capsys):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    kept.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, c) in sorted(brute_groups(texts).items()) if i == c]


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_words_hash_alike_wherever_blocks_are_cut(monkeypatch, block):
    monkeypatch.setattr(hashing, "BLOCK", block)
    texts = [b"Abc  def\nabc", b"", b" x", "é longerthanablock ABC".encode(), b"longerthanablock"]
    offsets = np.cumsum([0, *map(len, texts)])
    words, _, bounds = hashing.word_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets)
    plain = [w.lower() for t in texts for w in re.findall(rb"[^\x20\x09-\x0D]+", t)]
    assert len(words) == len(plain) == bounds[-1]
    assert len(set(words.tolist())) == len(set(plain))
    assert len(set(zip(words.tolist(), plain, strict=True))) == len(set(plain))


def test_exact_repeats(docs, no_docs, texts):
    rows = docs.select("doc_id", exact_dedup.text_digest("text").alias("digest")).cache()
    index = exact_dedup.build_index(exact_dedup.repeated_digests(rows))
    groups: dict[str, list[int]] = {}
    for i, t in texts:
        groups.setdefault(sha256((t or "").encode()).hexdigest(), []).append(i)
    expected = {(i, d, max(g), len(g), i == max(g)) for d, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.find_repeats(rows, index).collect()} == expected
    # Without history, and with history that knows none of the texts, all rows are grouped among themselves.
    nothing = exact_dedup.build_index(exact_dedup.repeated_digests(rows.limit(0)))
    assert {tuple(r) for r in exact_dedup.find_repeats(rows, nothing).collect()} == expected
    twice = exact_dedup.find_repeats(rows.unionAll(rows), index)
    assert twice.where("kept").count() == len(groups)
    assert exact_dedup.find_repeats(rows.limit(0), index).count() == 0


def test_index_has_one_slot_per_digest(spark):
    digests = [(sha256(str(i).encode()).hexdigest(), i, 2) for i in range(2000)]
    known = spark.createDataFrame(digests, "digest string, keep_id long, group_size long")
    slots = exact_dedup.build_index(known).selectExpr("inline(slots)").collect()
    assert sorted(map(tuple, slots)) == sorted(digests)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_repeats_match_sql(spark, data_root, scale):
    cols, expected = duckdb_rows(f"{data_root}/{scale}", exact_dedup.DOCUMENT_REPEATS_SQL)
    assert rows_of(exact_dedup.document_repeats(spark, f"{data_root}/{scale}"), cols) == expected


def test_shared_passages_are_found_and_removed(docs, no_docs, texts):
    found = repeated_passages.shared_passages(docs).cache()
    by_doc = {i: t for i, t in texts}
    spans = {r.doc_id: by_doc[r.doc_id][r.start : r.end] for r in found.collect() if 50 <= r.doc_id < 53}
    assert set(spans) == {50, 51, 52}
    assert all(len(s.split()) >= 40 and s.strip() in by_doc[50] for s in spans.values())
    assert not {r.doc_id for r in found.collect()} & {0, 1, 2, 5, 60, 61, 63, 64, 70, 71}
    cleaned = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, found).collect()}
    assert cleaned[50] == by_doc[50] and len(cleaned[51]) < len(by_doc[51]) - 150
    assert cleaned[20].strip() == "" and cleaned[3] == by_doc[3] and cleaned[60] is None
    assert repeated_passages.shared_passages(no_docs).count() == 0


def test_first_copy_with_earlier_phrases_is_kept_whole(spark):
    from tests.llm.conftest import prose

    passage = prose(40, 120)
    words = passage.split()
    phrases = f"{prose(41, 30)} {' '.join(words[10:25])} {prose(42, 30)} {' '.join(words[90:105])} {prose(43, 30)}"
    rows = [(1, phrases), (2, f"{prose(44, 40)} {passage} {prose(45, 40)}"), (3, f"{prose(46, 40)} {passage} {prose(47, 40)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.shared_passages(docs).cache()
    assert sorted((r.doc_id, r.first_doc_id, r.repeats) for r in found.collect()) == [(2, 2, False), (3, 2, True)]
    cleaned = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, found).collect()}
    assert cleaned[1] == phrases and cleaned[2] == rows[1][1] and " ".join(words[10:110]) not in cleaned[3]


def test_common_phrases_in_a_row_are_no_passage(spark):
    from tests.llm.conftest import prose

    words = prose(50, 200).split()
    rows = [(k, f"{prose(100 + k, 30)} {' '.join(words[5 * k : 5 * k + 18])} {prose(200 + k, 30)}") for k in range(38)]
    docs = spark.createDataFrame([*rows, (90, " ".join(words))], "doc_id long, text string")
    assert repeated_passages.shared_passages(docs).count() == 0


def test_chunks_cover_each_text_and_survive_insertions(spark):
    from tests.llm.conftest import prose

    text = prose(1, 400)
    docs = spark.createDataFrame([(1, text), (2, f"new words first {text}")], "doc_id long, text string")
    chunks = repeated_passages.text_chunks(docs).orderBy("doc_id", "nth").collect()
    first = [c for c in chunks if c.doc_id == 1]
    assert "".join(text[c.start : c.end] for c in first) == text
    second = {c.digest for c in chunks if c.doc_id == 2}
    assert sum(c.digest in second for c in first) >= len(first) - 3


def test_every_long_passage_has_enough_common_chunks():
    draw = np.random.default_rng(11)

    def chunks(words: np.ndarray) -> list[tuple[int, ...]]:
        cuts = np.flatnonzero(repeated_passages.chunk_ends(words, np.array([0, len(words)]))) + 1
        return [tuple(c.tolist()) for c in np.split(words, cuts)]

    for _ in range(3000):
        passage, *around = (draw.integers(0, 1 << 64, n, dtype=np.uint64) for n in (51, 30, 30, 30, 30))
        one = chunks(np.concatenate([around[0], passage, around[1]]))
        other = set(chunks(np.concatenate([around[2], passage, around[3]])))
        assert sum(len(c) for c in one if c in other) >= repeated_passages.MIN_WORDS
