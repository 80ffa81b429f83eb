"""Find personal data, and words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Masking them is not enough where a rare word in the same text points to the
person anyway.  How much a word reveals follows from the corpus: with
I = -log p(entity) as the information that knowing the entity carries, a word
that occurs with it reveals the share PMI(word, entity) / I.  Words that reveal
more than a threshold are marked too, and are generalised or removed together
with the data itself.  Most addresses and numbers are too rare to be judged alone,
so those of one mail domain, network, card issuer or telephone exchange also count
together as an entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import hashing
from tessera.llm.storage import stored
from tessera.session import read_table

KINDS = ("email", "ip", "card", "phone")
#: A word is marked if it reveals more than this share of an entity's information ...
DISCLOSURE = 0.9
#: ... and stands beside the entity in at least so many different texts.
MIN_TEXTS = 3
#: Bits of the fixed-size filter for words worth counting.
FILTER_SIZE = 1 << 20
#: Word counts that a task holds before it adds up those of equal words.
HELD_COUNTS = 1 << 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits never helps, and would cost quadratic time.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SCAN = (
    "doc_id long, text_key long, n_email long, n_ip long, n_card long, n_phone long, "
    "base string, entities array<long>, text string"
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for found in _DOMAIN.finditer(text):
        at, reach = found.start(), 64
        while True:
            before = text[max(done, at - reach) : at]
            start = at - len(before) + len(before.rstrip(_LOCAL))
            if start > max(done, at - reach) or at - reach <= done:
                break
            reach *= 4
        if start < at:
            done = found.end()
            yield start, done


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) in ``text``, in order; positions count characters."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = (part.lstrip("0") or "0" for part in m[0].split("."))
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _number(value: str) -> int:
    return int.from_bytes(blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _entities(kind: int, value: str) -> tuple[int, int]:
    """Numbers of a value and of the group that it belongs to."""
    value = re.sub("[ ().-]", "", value) if kind > 1 else value.lower()
    group = (value.rpartition("@")[2], value.rpartition(".")[0], value[:6], value[:-4])[kind]
    return _number(f"{kind}:{value}"), _number(f"{kind} group:{group}")


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts, spans and entities of every text; only texts with personal data are carried on."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("text_key", pa.int64())]
            + [(f"n_{k}", pa.int64()) for k in KINDS]
            + [("base", pa.string()), ("entities", pa.list_(pa.int64())), ("text", pa.string())]
        )
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                spans = find_personal_data(text)
                counts = np.bincount([k for _, k, _ in spans], minlength=len(KINDS)) if spans else [0] * 4
                base = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
                known = [n for a, k, b in spans for n in _entities(k, text[a:b])]
                rows.append((doc_id, _number(text) if spans else 0, *map(int, counts), base, known, text if spans else None))
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SCAN)


def _distinct_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, word hash) of the distinct words of each text."""
    for row, _, data, offsets in hashing.text_slices(column):
        words, _, bounds = hashing.word_hashes(data, offsets)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        order = np.lexsort((words, doc))
        doc, words = doc[order], words[order].view(np.int64)
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
        yield doc[new] + row, words[new]


def _words_beside(private: DataFrame) -> DataFrame:
    """(doc_id, text_key, term) for every distinct word of ``private`` texts."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, term in _distinct_words(batch.column(2)):
                rows = pa.array(row)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(term)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "term"])

    return private.select("doc_id", "text_key", "text").mapInArrow(words, "doc_id long, text_key long, term long")


def _summed(terms: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms, and the sum of each one's counts."""
    term, place = np.unique(np.concatenate(terms), return_inverse=True)
    total = np.zeros(len(term), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    return term, total


def _count_terms(docs: DataFrame, slots: np.ndarray) -> DataFrame:
    """Documents per word (term, with_term), for words whose hash falls on one of ``slots``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(FILTER_SIZE, bool)
        wanted[slots] = True
        terms, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, words in _distinct_words(batch.column(0)):
                term, n = np.unique(words[wanted[words % FILTER_SIZE]], return_counts=True)
                terms.append(term)
                counts.append(n)
                held += len(term)
                if held > HELD_COUNTS:
                    term, n = _summed(terms, counts)
                    if len(term) > HELD_COUNTS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])
                        term, n = term[:0], n[:0]
                    terms, counts, held = [term], [n], len(term)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(terms, counts)], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("with_term"))


def revealing_words(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """(doc_id, text_key, terms): words in documents with personal data that reveal it.

    Only entities in at least MIN_TEXTS different texts can be judged; copies of
    a text count once as evidence.
    """
    private = scanned.where("text is not null")
    owners = private.select("doc_id", "text_key", F.explode(F.array_distinct("entities")).alias("entity"))
    per_text = owners.groupBy("entity", "text_key").agg(F.count(F.lit(1)).alias("n"))
    recurring = stored(
        per_text.groupBy("entity")
        .agg(F.sum("n").alias("with_entity"), F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") >= MIN_TEXTS)
        .drop("texts"),
        "entities",
    )
    # One entity of each text stands for it where texts are counted.
    first = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("entity")) == 1
    exposed = owners.join(recurring, "entity").select("doc_id", "text_key", "entity", first.alias("counted"))
    texts = private.join(exposed.select("doc_id", "text_key").distinct(), ["doc_id", "text_key"], "left_semi")
    beside = stored(_words_beside(texts).join(exposed, ["doc_id", "text_key"]), "words-beside-entities")
    information = -F.log(F.col("with_entity") / scanned.count())

    def reveals(with_term: str) -> Column:
        return (information > 0) & (1 + F.log(F.col("together") / F.col(with_term)) / information > DISCLOSURE)

    # A word is in at least as many texts as hold it beside entities; common words fail on that alone.
    known = beside.where("counted").groupBy("term").agg(F.count(F.lit(1)).alias("at_least"))
    pairs = (
        beside.groupBy("entity", "term", "text_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") >= MIN_TEXTS)
        .join(recurring, "entity")
        .join(known, "term")
        .where(reveals("at_least"))
    )
    pairs = stored(pairs, "entity-words")
    # At most FILTER_SIZE numbers, whatever the corpus.
    marked = pairs.select(F.pmod("term", F.lit(FILTER_SIZE)).alias("slot")).distinct()
    slots = np.array([r["slot"] for r in marked.collect()], np.int64)
    telling = pairs.join(_count_terms(docs, slots), "term").where(reveals("with_term")).select("entity", "term")
    return (
        beside.join(telling, ["entity", "term"])
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("term").alias("terms"))
    )


def _word_spans(text: str, terms: set[int], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where words of ``terms`` stand in ``text``, outside the spans already ``taken``."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    words, begins, _ = hashing.word_hashes(data, np.array([0, len(data)]))
    chars = np.cumsum((data & 0xC0) != 0x80) - 1
    spans = []
    for i in np.flatnonzero(np.isin(words.view(np.int64), list(terms))):
        start = int(chars[begins[i]])
        end = _WORD.match(text, start).end()
        if not any(a < end and start < b for a, b in taken):
            spans.append((start, end))
    return spans


def disclosures(docs: DataFrame) -> DataFrame:
    """Personal data and revealing words of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_email, n_ip, n_card, n_phone, base and spans; ``base``
    lists the personal data as ``kind:start:end`` in order, ``spans`` adds the
    revealing words (kind ``term``).  Null texts count as empty and have none.
    """
    scanned = stored(scan_documents(docs), "personal-data")
    words = revealing_words(docs, scanned)

    @F.pandas_udf("string")
    def merge(base: pd.Series, text: pd.Series, terms: pd.Series) -> pd.Series:
        def spans(known: str, content: str, found) -> str:
            parts = [(int(a), KINDS.index(k), k, int(b)) for k, a, b in (s.split(":") for s in known.split(","))]
            taken = [(p[0], p[3]) for p in parts]
            parts += [(a, len(KINDS), "term", b) for a, b in _word_spans(content, set(found), taken)]
            return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(parts))

        return pd.Series([spans(*x) for x in zip(base, text, terms, strict=True)], dtype=object)

    added = (
        scanned.where("text is not null")
        .join(words, ["doc_id", "text_key"])
        .select("doc_id", "text_key", merge("base", "text", "terms").alias("spans"))
        .dropDuplicates(["doc_id", "text_key"])
    )
    return scanned.join(added, ["doc_id", "text_key"], "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base", F.coalesce("spans", "base").alias("spans")
    )


def sanitised(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span replaced in ``text``.

    Personal data gives way to its kind (``[email]``).  A revealing word is
    generalised to ``[number]`` or ``[name]`` if it has digits or a capital, and
    removed otherwise.  ``spans`` comes from :func:`disclosures`.
    """

    @F.pandas_udf("string")
    def replace(texts: pd.Series, lists: pd.Series) -> pd.Series:
        def clean(text: str | None, listed: str | None) -> str | None:
            if not text or not listed:
                return text
            kept, at = [], 0
            for kind, a, b in (s.split(":") for s in listed.split(",")):
                start, end = int(a), int(b)
                if start < at:
                    continue
                word = text[start:end]
                general = "[number]" if re.search(r"\d", word) else "[name]" if word != word.lower() else ""
                kept += [text[at:start], general if kind == "term" else f"[{kind}]"]
                at = end
            return "".join([*kept, text[at:]])

        return pd.Series([clean(*x) for x in zip(texts, lists, strict=True)], dtype=object)

    found = spans.select(F.col("doc_id").alias("_spans_doc"), F.col("spans").alias("_spans")).distinct()
    joined = docs.join(found, F.col("doc_id") == F.col("_spans_doc"), "left")
    return joined.withColumn("text", replace("text", "_spans")).select(*docs.columns)


def document_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing words in every text of ``documents``, with a digest of the former."""
    found = disclosures(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )

