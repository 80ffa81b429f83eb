"""Personal data, quality rules, URL rules, benchmark items and the pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, hashing, personal_data, quality, url_rules
from tests.conftest import duckdb_rows, rows_of
from tests.llm.conftest import prose


def plain_personal_data(text: str) -> list[tuple[int, int, int]]:
    """One plain pattern per kind, with the failing matches dropped."""

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data_patterns():
    # All addresses and numbers are made up.
    text = "Ask ann.b@mail.example or +49 (30) 1234-567. é 10.0.0.256 10.0.0.7, 4111 1111 1111 1111, 4111111111111112 @x.y a@b"
    kinds = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.find_personal_data(text)]
    assert kinds == [
        ("email", "ann.b@mail.example"),
        ("phone", "+49 (30) 1234-567"),
        ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1111"),
    ]
    draw = random.Random(3)
    found = 0
    for letters in ("0127.", "a1@.-é ", "0 14-", "+12 ()-.5", "+1a@.%0 -é"):
        for _ in range(3000):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))
            expected = plain_personal_data(text)
            assert personal_data.find_personal_data(text) == expected
            found += len(expected)
    assert found > 500


def test_long_runs_of_one_character_are_read():
    assert personal_data.find_personal_data("x" * 200_000 + "@a") == []
    assert personal_data.find_personal_data("1" * 200_000) == []
    zeros = "0" * 5000
    assert personal_data.find_personal_data(f"{zeros}.0.0.1 {zeros}1.2.3.{zeros}") == [(0, 1, 5006), (5007, 1, 15013)]
    assert personal_data.find_personal_data(f"{zeros}256.0.0.1 1.2.3.{'9' * 5000}") == []


def test_words_that_reveal_a_person_are_marked(spark, no_docs):
    # A made-up address always stands beside the made-up word "zorvath", and never beside others.
    rows = [(i, f"{prose(i, 30)} Zorvath {prose(90 + i, 5)} joe@mail.example the end") for i in range(6)]
    rows += [(10 + i, f"{prose(40 + i, 30)} the end") for i in range(40)] + [(70, None), (71, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.disclosures(docs).cache()
    spans = {r.doc_id: r.spans for r in found.collect()}
    text = dict(rows)
    for i in range(6):
        marked = [text[i][int(a) : int(b)] for k, a, b in (s.split(":") for s in spans[i].split(",")) if k == "term"]
        assert marked == ["Zorvath"]
    assert all(spans[i] == "" for i in spans if i >= 6)
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs, found).collect()}
    assert "[email]" in clean[0] and "[name]" in clean[0] and clean[10] == text[10] and clean[70] is None
    assert personal_data.disclosures(no_docs).count() == 0


def test_words_that_reveal_a_mail_domain_are_marked(spark):
    # Each made-up address stands in one text; the made-up word "Quellix" only beside those of one domain.
    rows = [(i, f"{prose(i, 30)} Quellix {prose(90 + i, 5)} user{i}@quellix.example the end") for i in range(5)]
    rows += [(10 + i, f"{prose(40 + i, 30)} user{i}@mail{i}.example the end") for i in range(5)]
    rows += [(20 + i, f"{prose(140 + i, 30)} the end") for i in range(40)]
    text = dict(rows)
    for r in personal_data.disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        marked = [text[r.doc_id][int(a) : int(b)] for k, a, b in (s.split(":") for s in r.spans.split(",") if s) if k == "term"]
        assert marked == (["Quellix"] if r.doc_id < 5 else [])


def test_revealing_words_are_marked_to_their_end():
    word = "é" + "x" * 9000
    data = np.frombuffer(word.encode(), np.uint8)
    term = int(hashing.word_hashes(data, np.array([0, len(data)]))[0].view(np.int64)[0])
    assert personal_data._word_spans(f"ñ {word} end", {term}, []) == [(2, 2 + len(word))]


@pytest.mark.parametrize("held", [4, 40, 1 << 20])
def test_words_are_counted_once_per_text(docs, texts, monkeypatch, held):
    monkeypatch.setattr(personal_data, "HELD_COUNTS", held)
    found = personal_data._count_terms(docs, np.arange(personal_data.FILTER_SIZE)).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = Counter(w for _, t in texts for w in set(re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))))
    assert sorted(r.with_term for r in found) == sorted(plain.values())


def test_quality_rules_hold_out_and_score(spark, no_docs):
    rows = [(i, prose(i, 80) if i % 3 else "BUY NOW!! " * 30) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).where("doc_id < 400")
    scored = quality.score_documents(docs, labels).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    assert held and all(r.predicted == (r.doc_id % 3 != 0) for r in held)
    assert quality.score_documents(no_docs, labels).count() == 0
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_verdicts_match_sql(spark, data_root, scale):
    cols, expected = duckdb_rows(f"{data_root}/{scale}", url_rules.PAGE_VERDICTS_SQL)
    assert rows_of(url_rules.page_verdicts(spark, f"{data_root}/{scale}"), cols) == expected


def test_nested_url_rules(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RUN", 7)  # several parts per host
    draw = random.Random(6)
    hosts = ["a.b", "c.a.b", "b", "x.b", "", "ab", "a..b"]
    paths = ["/" + "".join(draw.choice("pq/") for _ in range(draw.randint(0, 5))) for _ in range(60)]
    rules = {(draw.choice(hosts[:4]), draw.choice(paths)): draw.choice(["allow", "block"]) for _ in range(25)}
    urls = {(draw.choice(hosts), draw.choice([*paths, ""])) for _ in range(300)}
    found = url_rules.judge(
        spark.createDataFrame(sorted(urls), "host string, path string"),
        spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string"),
    ).collect()
    assert len(found) == len(urls)
    for r in found:
        fits = [h + p for h, p in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert len(r.rule or "") == max(map(len, fits), default=0) and (r.rule in fits or not fits)


def test_urls_of_a_common_host_are_dealt_by_part(spark):
    """Without broadcast joins, URLs are shuffled by key and part below the sweep."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        urls = spark.createDataFrame([("a.com", "/x"), ("com", "/de/")], "host string, path string")
        rules = spark.createDataFrame([("com", "/de/", "block")], "host string, path string, verdict string")
        plan = url_rules.judge(urls, rules)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = plan[plan.index("Window [last(stack") :]
    shuffle = below[below.index("Exchange hashpartitioning") :].split("\n")[0]
    assert "key" in shuffle and "part" in shuffle.replace("hashpartitioning", "")


def test_urls_without_rules_or_rows(spark):
    urls = spark.createDataFrame([("a.com", "/x"), (None, None), ("a.com", "/x")], "host string, path string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_rules.judge(urls, rules).collect()} == {url_rules.DEFAULT}
    assert url_rules.judge(urls.where("false"), rules).count() == 0


def test_benchmark_search_equals_comparing_every_item_with_every_text(spark):
    draw = random.Random(12)
    items = [prose(300 + i, n) for i, n in enumerate([1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 15, 20, 30, 45])]
    texts = []
    for i in range(120):
        copy = list(draw.choice(items))
        for _ in range(draw.randint(0, len(copy) // 15 + 1)):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "zz"])
        texts.append(f"{prose(400 + i, draw.randint(0, 12))}{draw.choice([' ', ', ', 'a'])}{''.join(copy)}{draw.choice([' ', 's '])}end")
    expected = set()
    for d, text in enumerate(texts):
        for n, item in enumerate(items):
            allowed = len(item) // decontamination.CHARS_PER_EDIT
            edits = decontamination.closest_match(item, text)[0]
            whole = allowed or re.search(rf"\b{re.escape(item)}\b", text)
            if edits <= allowed and whole:
                expected.add((d, n, edits))
    found = decontamination.find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == expected and len(found) == len(expected) > 40


def test_benchmark_items_with_edits(spark, docs, no_docs):
    item = prose(42, 40)
    edited = item[:30] + item[32:90] + "zz" + item[90:]
    rows = [(1, f"{prose(1, 50)}\n{item.upper()} end"), (2, f"é {edited}"), (3, prose(3, 200)), (4, item[: len(item) // 2])]
    found = decontamination.find_items(
        spark.createDataFrame([*rows, (5, None), (6, "")], "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 0), (2, 7, 4)]
    assert {r.doc_id: rows[r.doc_id - 1][1][r.start : r.end].lower() for r in found} == {1: item, 2: edited}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(docs, nothing).count() == 0
    assert decontamination.find_items(no_docs, spark.createDataFrame([(7, item)], nothing.schema)).count() == 0


def test_short_benchmark_items_match_whole_words(spark):
    rows = [(1, "He asked:\tWho wrote\nHamlet? Nobody knew."), (2, "who wrote hamlets"), (3, "Who wrote Hamlt?"), (4, "hamlet")]
    found = decontamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, "Who wrote Hamlet?"), (8, " wrote hamlet\n"), (9, " ")], "item_id long, text string"),
    ).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 0, 10, 27), (1, 8, 0, 14, 26)]


def test_edit_distance_against_the_full_table():
    draw = random.Random(8)
    for _ in range(300):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 12)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 20)))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, d in enumerate(item):
                new.append(min(row[i] + (c != d), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert decontamination.closest_match(item, text)[0] == best


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("digest", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = kept.cache()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
