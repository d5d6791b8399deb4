"""Removal of personal data and of terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities.
A term discloses an entity if seeing the term makes the entity much likelier:
corpus counts of terms, entities and the documents in which both stand estimate
by how much. Terms above the thresholds are generalised or removed with the
entities.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import documents, membership, own_columns, spare, stored
from tradelens.llm.textarrays import LETTER, chunks, in_filter, lists, running_hash, span_hash, words

KINDS = ("email", "ip", "card", "phone")
#: Different texts in which a term must stand with an entity; exact copies of a text count once.
LEAST_TEXTS = 3
#: Counts of terms that a task holds before it hands them on.
HELD_COUNTS = 1 << 20
#: Share of an entity's information that a term must give away to be generalised or removed.
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: Share of a term's documents that must hold the entity, so that few others lose words.
LEAST_SHARE = 0.5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from each later one, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses; each sign is read a fixed number of times."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(end, at + 1))
    return found


def is_ip(value: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in value.split("."))


def is_card(value: str) -> bool:
    digits = [int(c) for c in value if c not in " -"] if len(value) < 40 else []
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(value: str) -> bool:
    return 8 <= sum(c.isdigit() for c in value) <= 15


def entities(text: str) -> list[list[tuple[int, int]]]:
    """Spans of each kind in code points, in the order of ``KINDS``."""
    return [emails(text), *([m.span() for m in pattern.finditer(text) if check(m[0])]
                            for pattern, check in ((_IP, is_ip), (_CARD, is_card), (_PHONE, is_phone)))]


_FOUND = pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS), ("spans", pa.string()), ("entities", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64()))])


def word_hashes(text: str, inside: np.ndarray = LETTER) -> np.ndarray:
    """The distinct runs of ``inside`` bytes in a text, without regard to A-Z case."""
    found = [np.zeros(0, np.int64)]
    for _, data, offsets in chunks(pa.array([text])):
        starts, ends, _ = words(data, offsets, inside)
        found.append(span_hash(running_hash(data), starts, ends).view(np.int64))
    return np.unique(np.concatenate(found))


def inspect(text: pa.Array) -> pa.Array:
    """Entities of each text and, if it has any, the terms outside of them."""
    out = []
    for value in text.to_pylist():
        value = value or ""
        found = entities(value)
        row = {f"n_{k}": len(s) for k, s in zip(KINDS, found)}
        row["spans"] = ",".join(f"{k}:{a}:{b}" for k, spans in zip(KINDS, found) for a, b in spans)
        covered = sorted(s for spans in found for s in spans)
        row["entities"] = np.unique([word_hashes(value[a:b], np.ones(256, bool))[0] for a, b in covered]) if covered else []
        rest, end = [], 0
        for a, b in covered:
            rest.append(value[end:max(a, end)])
            end = max(end, b)
        row["terms"] = word_hashes(" ".join([*rest, value[end:]])) if covered else []
        out.append(row)
    return pa.array(out, _FOUND)


def row_key(docs: DataFrame) -> Column:
    """Names a row by its content, so that nulls and repeated rows do no harm."""
    return F.xxhash64("doc_id", "text")


def term_words(text: pa.Array, bits: np.ndarray):
    """(first row, bytes, offsets, rows, terms, starts, ends) of the words in a filter, for successive runs of texts."""
    for row, data, offsets in chunks(text):
        starts, ends, rows = words(data, offsets, LETTER)
        term = span_hash(running_hash(data), starts, ends).view(np.int64)
        hit = in_filter(bits, term)
        yield row, data, offsets, rows[hit], term[hit], starts[hit], ends[hit]


def document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n_term): the number of documents that hold each of ``terms``, and a few other terms.

    Tasks add up what they read, so a word of every document costs few rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(membership(terms))

    def summed(parts):
        terms, places = np.unique(np.concatenate([t for t, _ in parts]), return_inverse=True)
        return terms, np.bincount(places, np.concatenate([n for _, n in parts]), len(terms)).astype(np.int64)

    def count(batches):
        parts = [(np.zeros(0, np.int64),) * 2]
        for batch in batches:
            for _, _, _, rows, term, _, _ in term_words(batch["text"], shared.value):
                order = np.lexsort((rows, term))
                rows, term = rows[order], term[order]
                new = (np.diff(rows, prepend=-1) != 0) | (np.diff(term, prepend=0) != 0)
                parts.append(np.unique(term[new], return_counts=True))
                if sum(len(t) for t, _ in parts) > HELD_COUNTS:
                    parts = [summed(parts)]
                if len(parts[0][0]) > HELD_COUNTS // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, parts.pop())], ["term", "n"])
                    parts = [(np.zeros(0, np.int64),) * 2]
        yield pa.RecordBatch.from_arrays([*map(pa.array, summed(parts))], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, term, start, end) of every occurrence of ``terms``, and of a few other terms, in whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(membership(terms.select("term")))
    schema = pa.schema([("key", pa.int64()), ("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches):
        for batch in batches:
            keys = batch["key"].to_numpy()
            for row, data, offsets, rows, term, starts, ends in term_words(batch["text"], shared.value):
                points = np.zeros(len(data) + 1, np.int64)
                np.cumsum((data & 0xC0) != 0x80, out=points[1:])
                first = points[offsets[rows]]
                yield pa.RecordBatch.from_arrays([keys[row + rows], term, points[starts] - first, points[ends] - first], schema=schema)

    return docs.select(row_key(docs).alias("key"), "text").mapInArrow(find, "key long, term long, start long, end long")


def disclosing_terms(both: DataFrame, with_term: DataFrame, with_entity: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """(term, disclosure): the largest share of an entity's information that a term gives away.

    With P(e) the share of documents that hold entity e and P(e|t) that share
    among documents with term t, the disclosure is log P(e|t)/P(e) divided by
    -log P(e): 1 if the term tells the entity for certain, 0 if it tells nothing.
    P(e|t) must reach ``LEAST_SHARE``.
    Terms that meet a frequent entity by chance don't count: of ``n_terms`` terms,
    fewer than one would meet it so often if they had nothing to do with it.
    """
    information = F.log(F.lit(float(n_docs) + 1) / F.col("n_entity"))
    gained = F.log(F.col("n_both") / F.col("n_term")) + information
    return (both.join(with_term, "term").join(with_entity, "entity")
            .where(F.col("n_both") >= LEAST_SHARE * F.col("n_term"))
            .where(gained * F.col("texts") >= F.log(F.lit(n_terms + 1.0)))
            .groupBy("term").agg(F.max(gained / information).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE_FROM))


def meetings(texts: DataFrame, with_entity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entity, term, n_both, texts) of terms and entities in the same documents, and (term, n_term), the least documents of a term.

    ``texts`` (entities, terms, n) has a row for each different text. Entities
    of few texts, and terms that are too rare or too frequent to disclose any
    entity, are left out before the others are paired.
    """
    highest = with_entity.agg(F.max("n_entity")).first()[0] or 0
    at_least = stored(texts.select("n", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("n").alias("n_term"), F.count("*").alias("texts"))
                      .where((F.col("texts") >= LEAST_TEXTS) & (F.col("n_term") * LEAST_SHARE <= highest)).drop("texts"), "rare-terms")
    wanted = [texts.sparkSession.sparkContext.broadcast(membership(ids)) for ids in (with_entity.select("entity"), at_least.select("term"))]

    def those_in(shared):
        def pick(values: pa.Array) -> pa.Array:
            flat, counts = values.flatten().to_numpy(), np.diff(values.offsets.to_numpy())
            hit = in_filter(shared.value, flat)
            return lists(flat[hit], np.bincount(np.repeat(np.arange(len(values)), counts)[hit], minlength=len(values)))
        return F.arrow_udf(pick, "array<long>")

    near = texts.select("n", those_in(wanted[0])("entities").alias("entities"), those_in(wanted[1])("terms").alias("terms"))
    pairs = near.select("n", "terms", F.explode("entities").alias("entity")).select("n", "entity", F.explode("terms").alias("term"))
    both = (pairs.groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS))
    return stored(both, "term-meetings"), at_least


def find_private(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n_email, n_ip, n_card, n_phone, base, terms) for each row of (doc_id, text).

    ``base`` lists the entities as kind:start:end; ``terms`` holds the spans of
    disclosing terms with their disclosure. A term is a run of letters that
    stands outside the entities in ``LEAST_TEXTS`` different texts with the same
    entity, anywhere in them. Null texts count as empty. Repeated rows each get
    the full result.
    """
    inspected = stored(docs.select("doc_id", row_key(docs).alias("key"), F.xxhash64("text").alias("of_text"), F.arrow_udf(inspect, (
        "struct<n_email:long,n_ip:long,n_card:long,n_phone:long,spans:string,entities:array<long>,terms:array<long>>"))("text").alias("f")), "private-data")
    n_docs = inspected.count()
    texts = stored(inspected.where(F.size("f.entities") > 0).groupBy("of_text").agg(
        F.first("f.entities").alias("entities"), F.first("f.terms").alias("terms"), F.count("*").alias("n")).drop("of_text"), "texts-with-entities")
    with_entity = stored(texts.select("n", F.explode("entities").alias("entity")).groupBy("entity").agg(F.sum("n").alias("n_entity"), F.count("*").alias("texts"))
                         .where(F.col("texts") >= LEAST_TEXTS).drop("texts"), "repeated-entities")
    both, at_least = meetings(texts, with_entity)
    counts = (with_entity, n_docs, at_least.count())
    candidates = stored(disclosing_terms(both, at_least, *counts).select("term"), "disclosing-candidates")
    terms = stored(disclosing_terms(both, document_counts(docs, candidates), *counts), "disclosing-terms")
    found = occurrences(docs, terms)
    spans = (found.join(terms, "term").distinct().groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "disclosure"))).alias("terms")))
    return inspected.join(spans, "key", "left").select(
        "doc_id", "key", *[f"f.n_{k}" for k in KINDS], F.col("f.spans").alias("base"), "terms")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with private data taken out of ``text``.

    Entities become [EMAIL], [IP], [CARD] or [PHONE]; terms that disclose an
    entity outright are removed, weaker ones become [TERM]. Null texts stay
    null; other columns and repeated rows stay as they are.
    """
    def clean(text: pa.Array, base: pa.Array, terms: pa.Array) -> pa.Array:
        out = []
        for value, spans, extra in zip(text.to_pylist(), base.to_pylist(), terms.to_pylist()):
            marks = [(int(a), int(b), f"[{k.upper()}]") for k, a, b in (s.split(":") for s in (spans or "").split(",") if s)]
            marks += [(t["start"], t["end"], "" if t["disclosure"] >= REMOVE_FROM else "[TERM]") for t in extra or []]
            parts, end = [], 0
            for a, b, label in sorted(marks):
                if a >= end:
                    parts += [value[end:a], label]
                end = max(end, b)
            out.append(None if value is None else "".join(parts) + value[end:])
        return pa.array(out, pa.string())

    key, base, terms = spare(docs, "key", "base", "terms")
    found = find_private(docs).select(F.col("key").alias(key), F.col("base").alias(base), F.col("terms").alias(terms)).dropDuplicates([key])
    return (docs.withColumn(key, row_key(docs)).join(found, key)
            .withColumn("text", F.arrow_udf(clean, "string")("text", base, terms)).select(*own_columns(docs)))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts, spans and a digest of the spans."""
    found = find_private(documents(spark, folder).select("doc_id", "text"))
    extra = F.transform(F.coalesce("terms", F.array()), lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"),
                        F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), extra).alias("spans"))
