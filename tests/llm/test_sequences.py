"""Token counts, packing and shards."""

from __future__ import annotations

import os
import random
from binascii import crc32
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import packing, sharding, token_counts, tokenizers


def reference_ids(text: str | None) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_the_tokenizer(monkeypatch):
    encoder = tokenizers.WordEncoder(tokenizers.vocabulary("word_bpe_49k.json"))
    draw = random.Random(4)
    texts = ["".join(draw.choice("abcéöñ'.,12 -|@Σİ日́🙂\n\t") for _ in range(draw.randint(0, 60))) for _ in range(400)]
    texts += ["<|endoftext|> a", "don't I'll", "a\x01b", "x\xa0y", "ΣΑΣ ẞß", "", " "]
    expected = [reference_ids(t) for t in texts]
    assert [e.tolist() for e in encoder.encode_all(texts)] == expected
    monkeypatch.setattr(tokenizers, "REMEMBERED_WORDS", 20)
    again = [e.tolist() for i in range(0, len(texts), 7) for e in encoder.encode_all(texts[i : i + 7])]
    assert again == expected


def test_packing_is_a_round_trip(docs, no_docs, texts):
    packed = packing.packed_documents(docs).collect()
    ids = {i: [*reference_ids(t), packing.END_ID] for i, t in texts}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and p.doc_tokens == len(ids[p.doc_id])
        assert crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32
        pieces[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for runs, whole in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for key, spans in runs.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at
                at += length
            assert at == whole[key] if whole else at <= packing.SEQUENCE
    assert set(pieces) == set(ids)
    assert len(sequences) <= -(-sum(map(len, ids.values())) // packing.SEQUENCE) + 1
    assert packing.packed_documents(no_docs).count() == 0


def test_closest_filling_is_the_best_subset():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(5)}
        room = draw.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.closest_filling(counts, room)
        assert sum(n * used for n, used in chosen) == max(s for s in sums if s <= room)
        assert all(used <= counts[n] for n, used in chosen)


def test_long_blanks_are_counted_as_short_ones():
    ranks = tokenizers.vocabulary("byte_bpe_50k.tiktoken")
    whole, cut = tokenizers.byte_length_counter(ranks), tokenizers.byte_length_counter(ranks, long_blank=3)
    draw = random.Random(6)
    texts = ["".join(draw.choice(" \n\t\x1c\u2003ab1.") * draw.randint(1, 6) for _ in range(12)) for _ in range(2000)]
    assert cut(texts) == whole(texts)
    blanks = [f"{a}{c * 1_000_000}{b}" for c in " \n" for a, b in (("", ""), ("a", ""), ("a", "b"), ("", "1"))]
    shorter = [t.replace(" " * 999_000, "").replace("\n" * 999_000, "") for t in blanks]
    # This vocabulary has no token of several spaces, and one of two line breaks.
    assert whole(blanks) == [n + (999_000 if " " in t else 499_500) for n, t in zip(whole(shorter), blanks, strict=True)]


def test_token_totals_for_every_limit(docs, no_docs, texts):
    lengths = tokenizers.byte_length_counter(tokenizers.vocabulary("byte_bpe_50k.tiktoken"))([t or "" for _, t in texts])
    limits = token_counts.context_limits(token_counts.length_histogram(docs)).cache()
    rows = limits.collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.docs_at_least == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_at_least == sum(n for n in lengths if n >= r.n_tokens)
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
        assert r.tokens_kept + r.tokens_lost == sum(lengths)
        assert abs(r["quantile"] - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-9
    for limit in (1, 100, 5000, 10**7):
        kept = token_counts.tokens_kept_at(limits, limit).first()
        assert kept.tokens_kept == sum(min(n, limit) for n in lengths)
    assert token_counts.context_limits(token_counts.length_histogram(no_docs)).count() == 0


def test_shards_are_even_and_move_little(docs, no_docs, texts):
    found = sharding.assign_shards(docs, ["doc_id", "text"], 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == sorted(len(texts) // 5 + (i < len(texts) % 5) for i in range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(no_docs, ["doc_id"], 5).count() == 0


def test_rows_pass_only_full_shards():
    owners = sharding.ring(6, arcs=512)
    draw = random.Random(1)
    counts = {arc: draw.randint(1, 40) for arc in draw.sample(range(512), 300)}
    parts = sharding.deal_arcs(counts, 6, owners)
    share = sum(counts.values()) / 6
    home = defaultdict(int)
    for arc, n in counts.items():
        home[owners[arc]] += n
    moved = 0
    for (arc, rank, shard, _), after in zip(parts, [*parts[1:], (None,) * 4], strict=True):
        size = (after[1] if after[0] == arc else counts[arc]) - rank
        moved += size * (shard != owners[arc])
    assert moved <= sum(max(0, n - int(share)) for n in home.values())
