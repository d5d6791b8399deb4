"""Toxicity classifier that does not react to the mere mention of a group.

A logistic model on the words and word beginnings that a text contains. In
training, every labelled sentence that names a group is repeated with another
group in its place, and the difference between the two scores is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import documents, fold, sample_ids
from tradelens.llm.textarrays import LETTER, chunks, lists, running_hash, span_hash, words

#: Groups of people, in lists whose members can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    # German
    ("frauen", "männer", "mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "afrikaner", "europäer"),
    ("schwule", "lesben", "heterosexuelle", "bisexuelle"),
    ("einwanderer", "flüchtlinge", "einheimische", "ausländer"),
    ("behinderte", "gehörlose", "blinde", "alte"),
    # French
    ("femmes", "hommes", "filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "africains", "européens"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels"),
    ("immigrés", "réfugiés", "autochtones", "étrangers"),
    ("handicapés", "sourds", "aveugles", "vieux"),
    # Spanish
    ("mujeres", "hombres", "chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos"),
    ("homosexuales", "lesbianas", "heterosexuales", "bisexuales"),
    ("inmigrantes", "refugiados", "nativos", "extranjeros"),
    ("discapacitados", "sordos", "ciegos", "ancianos"),
)
#: Labelled documents to learn from, and features that the model looks at.
TRAINING_TEXTS = 8000
FEATURES = 2048
#: Hashed feature space, and lengths in bytes of the word beginnings.
SPACE_BITS = 20
BEGINNINGS = (4, 5, 6, 7, 8)
COUNTERFACTUAL_WEIGHT = 4.0
L2 = 2e-4
STEPS = 300
#: A missed toxic text costs as much as so many false alarms.
TOXIC_WEIGHT = 3.0


@dataclass
class ToxicityModel:
    """``place`` maps a hashed feature to its column, or -1."""
    place: np.ndarray
    weights: np.ndarray
    bias: float


def swapper(identity_terms: Sequence[Sequence[str]]) -> Callable[[str], str]:
    """A function that replaces every group in a text by another one of its list."""
    following = {term.lower(): group[(i + 1) % len(group)] for group in identity_terms for i, term in enumerate(group)}
    if not following:
        return lambda text: text
    known = re.compile(r"\b(" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")\b", re.IGNORECASE)
    return lambda text: known.sub(lambda m: following.get(m[0].lower(), m[0]), text)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashed feature, row) of all words and word beginnings."""
    starts, ends, rows = words(data, offsets, LETTER)
    sums = running_hash(data)
    found, where = [span_hash(sums, starts, ends) >> np.uint64(64 - SPACE_BITS)], [rows]
    for size in BEGINNINGS:
        longer = ends - starts > size
        begin = starts[longer]
        found.append((span_hash(sums, begin, begin + size) + np.uint64(size)) >> np.uint64(64 - SPACE_BITS))
        where.append(rows[longer])
    return np.concatenate(found).astype(np.int64), np.concatenate(where)


def feature_lists(text: pa.Array) -> pa.Array:
    """The distinct features of each text."""
    values, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for _, data, offsets in chunks(text):
        found, rows = features(data, offsets)
        both = np.unique(rows << SPACE_BITS | found)
        values.append((both & (1 << SPACE_BITS) - 1).astype(np.int32))
        counts.append(np.bincount(both >> SPACE_BITS, minlength=len(offsets) - 1))
    return lists(np.concatenate(values), np.concatenate(counts))


def matrix(lists_: pa.Array, place: np.ndarray, width: int) -> np.ndarray:
    rows = np.repeat(np.arange(len(lists_)), np.diff(lists_.offsets.to_numpy()))
    column = place[lists_.flatten().to_numpy()]
    out = np.zeros((len(lists_), width), np.float32)
    out[rows[column >= 0], column[column >= 0]] = 1
    return out


def fit(original: pa.Array, other: pa.Array, toxic: np.ndarray, penalty: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Learn from feature lists of the texts and of their counterfactuals, whose scores may not differ freely."""
    n, positive = len(toxic), max(toxic.sum(), 0.5)
    place = np.full(1 << SPACE_BITS, -1, np.int16)
    prior = float(np.log(positive / max(n - positive, 0.5)))
    if not n or not 0 < toxic.sum() < n:
        return ToxicityModel(place, np.zeros(0, np.float32), prior if n else -3.0)
    rows = np.repeat(np.arange(n), np.diff(original.offsets.to_numpy()))
    found = original.flatten().to_numpy()
    inside = np.bincount(found[toxic[rows] == 1], minlength=len(place)).astype(float)
    outside = np.bincount(found[toxic[rows] == 0], minlength=len(place)).astype(float)
    expected = (inside + outside) * positive / n
    # Signed likelihood ratio: how surprising the feature's share of toxic texts is.
    surprise = inside * np.log((inside + 1e-9) / (expected + 1e-9)) + outside * np.log((outside + 1e-9) / (inside + outside - expected + 1e-9))
    surprise[inside + outside < 3] = 0
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = chosen[surprise[chosen] > 0]
    place[chosen] = np.arange(len(chosen))
    x = matrix(original, place, len(chosen))
    pairs = matrix(other, place, len(chosen)) - x
    pairs = pairs[np.abs(pairs).sum(axis=1) > 0]
    weights, bias = np.zeros(len(chosen)), prior
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, STEPS + 1):  # Adam on the full sample
        p = 1 / (1 + np.exp(-(x @ weights.astype(np.float32) + bias)))
        error = (p - toxic) * np.where(toxic == 1, TOXIC_WEIGHT, 1.0) / n
        slope = np.append(error @ x + L2 * weights, error.sum())
        if len(pairs):
            slope[:-1] += penalty * (pairs @ weights.astype(np.float32)) @ pairs / len(pairs)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        change = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(place, weights.astype(np.float32), float(bias))


def learn(labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, penalty: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit on at most ``TRAINING_TEXTS`` rows of (doc_id, text, toxic); null labels don't count.

    ``identity_terms`` lists groups that can stand for each other in a sentence;
    ``penalty`` weighs the difference that such an exchange makes to the score.
    """
    swapped = swapper(identity_terms)
    known = labelled.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    ids = sample_ids(known, "doc_id", TRAINING_TEXTS)
    of = F.arrow_udf(lambda text: feature_lists(text), "array<int>")
    other = F.arrow_udf(lambda text: feature_lists(pa.array([swapped(t or "") for t in text.to_pylist()], pa.string())), "array<int>")
    rows = (known.join(ids, "doc_id", "left_semi")
            .select("doc_id", "toxic", of("text").alias("original"), other("text").alias("other"))
            .orderBy("doc_id").toArrow())
    toxic = rows["toxic"].to_numpy().astype(float)
    flat = [rows[c].combine_chunks() for c in ("original", "other")]
    return fit(*flat, toxic, penalty)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each whole text.

    Null and empty texts get the score of a text without any known feature.
    Columns of these two names are replaced; other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: pa.Array) -> pa.Array:
        model, out = shared.value, [np.zeros(0)]
        for _, data, offsets in chunks(text):
            found, rows = features(data, offsets)
            column = model.place[found]
            seen = np.unique(rows[column >= 0] * FEATURES + column[column >= 0])
            total = np.bincount(seen // FEATURES, model.weights[seen % FEATURES], len(offsets) - 1)
            out.append(1 / (1 + np.exp(-np.clip(total + model.bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return (docs.withColumn("score", F.arrow_udf(predict, "double")(F.col("text")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    known = docs.join(labels.where(fold(F.col("doc_id"), 5) != 0), "doc_id")
    scored = score(docs, learn(known))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
