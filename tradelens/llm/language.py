"""Language identification with string kernels.

Two texts are alike by the share of byte n-grams that both contain (a blended
spectrum kernel on n-gram presence). Landmark texts span the kernel's space
(Nystroem), and one ridge regression per language separates it from the rest.
The kernel is a dot product of presence vectors, so landmarks and regression
fold into one weight matrix, and texts are scored by a product with it.

The regressions only compare languages. Whether a text is in any of them shows
in how common its n-grams are among the labelled texts of the chosen language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import documents, fold, own_columns, sample_ids, spare
from tradelens.llm.textarrays import chunks

#: Hashed n-gram space and the n-gram lengths in bytes.
DIMENSIONS = 8192
LENGTHS = (2, 3, 4)
#: Labelled texts per language to learn from, and landmarks among all of them.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 0.01
UNKNOWN = "und"
#: A text is kept from this share of the familiarity that labelled texts usually have.
LEAST_FAMILIAR = 0.3


@dataclass
class LanguageModel:
    """``common`` holds the share of each language's texts that contain an n-gram."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    common: np.ndarray
    least_familiar: float


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: which hashed n-grams it contains, scaled to length one."""
    n = len(offsets) - 1
    found = np.zeros(n * DIMENSIONS, bool)
    rows = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    gram = np.zeros(len(data), np.uint32)
    for size in range(1, max(LENGTHS) + 1):
        gram = gram[:len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1:].astype(np.uint32) + np.uint32(1)
        if size in LENGTHS and len(gram):
            place = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            whole = rows[size - 1:] == rows[:len(gram)]
            found[(rows[:len(gram)] * DIMENSIONS + place)[whole]] = True
        if not len(gram):
            break
    matrix = found.reshape(n, DIMENSIONS)
    scale = 1 / np.sqrt(np.maximum(matrix.sum(axis=1), 1))
    return matrix.astype(np.float32) * scale[:, None].astype(np.float32)


def familiarity(x: np.ndarray, common: np.ndarray, language: np.ndarray) -> np.ndarray:
    """How common the n-grams of each text are in its language: about 0 for random ones, 1 for the most common."""
    n = np.maximum((x > 0).sum(axis=1), 1)
    mean = (x @ common)[np.arange(len(x)), language] / np.sqrt(n)
    usual = common.mean(axis=0)[language]
    best = (np.cumsum(-np.sort(-common, axis=0), axis=0) / np.arange(1, DIMENSIONS + 1)[:, None])[n - 1, language]
    return (mean - usual) / np.maximum(best - usual, 1e-6)


def shares(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The share of each language's texts that contain an n-gram; ``known`` marks the language of each row."""
    return ((x > 0).T.astype(np.float32) @ known.astype(np.float32)) / np.maximum(known.sum(axis=0), 1).astype(np.float32)


def fit(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Learn from labelled texts; without any, every text is of unknown language."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0, np.float32), np.zeros((DIMENSIONS, 0), np.float32), 0.0)
    x = np.vstack([presence(data, offsets) for _, data, offsets in chunks(texts)])
    y = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    chosen = np.random.default_rng(5).permutation(len(x))[:LANDMARKS]
    landmarks = x[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    usable = values > 1e-6 * values.max(initial=1e-9)
    to_features = landmarks.T.astype(float) @ (vectors[:, usable] / np.sqrt(values[usable]))
    features = x @ to_features
    mean, middle = features.mean(axis=0), y.mean(axis=0)
    centred = features - mean
    dual = np.linalg.solve(centred.T @ centred + RIDGE * len(x) * np.eye(centred.shape[1]) / 10, centred.T @ (y - middle))
    # Each half of the texts is held against the other, as new texts will be.
    known, half = y > 0, np.arange(len(x)) % 2 == 0
    held_out = [familiarity(x[part], shares(x[~part], known[~part]), known[part].argmax(axis=1)) for part in (half, ~half)]
    return LanguageModel(languages, (to_features @ dual).astype(np.float32), (middle - mean @ dual).astype(np.float32),
                         shares(x, known), LEAST_FAMILIAR * float(np.median(np.concatenate(held_out))))


def learn(labelled: DataFrame) -> LanguageModel:
    """Fit on at most ``TEXTS_PER_LANGUAGE`` texts of each language in (doc_id, text, lang)."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    ids = sample_ids(known, "doc_id", TEXTS_PER_LANGUAGE, per="lang")
    rows = known.join(ids, "doc_id", "left_semi").select("doc_id", "text", "lang").orderBy("doc_id").toArrow()
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0. Columns of
    these two names are replaced; all other columns and repeated rows stay.
    """
    familiar, = spare(docs, "familiar")
    return guessed(docs, model, "lang_pred", "score", familiar).drop(familiar)


def guessed(docs: DataFrame, model: LanguageModel, lang_pred: str, score: str, familiar: str) -> DataFrame:
    """``docs`` with columns of these names; the last tells whether the text is like those of its language."""
    guess, = spare(docs, "guess")
    names = (lang_pred, score, familiar)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: pa.Array) -> pa.Array:
        model, best, score, familiar = shared.value, [], [], []
        for _, data, offsets in chunks(text):
            x = presence(data, offsets)
            margin = x @ model.weights + model.bias
            best.append(margin.argmax(axis=1))
            familiar.append(familiarity(x, model.common, best[-1]) >= model.least_familiar)
            score.append(np.clip((1 + margin.max(axis=1)) / 2, 0, 1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best))) if best else pa.array([], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score).astype(float) if score else [], pa.float64()),
                                            pa.array(np.concatenate(familiar) if familiar else [], pa.bool_())], ["lang", "score", "familiar"])

    found = F.arrow_udf(predict, "struct<lang:string,score:double,familiar:boolean>")
    readable = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    if not model.languages:
        return docs.withColumns(dict(zip(names, (F.lit(UNKNOWN), F.lit(0.0), F.lit(False)))))
    return (docs.withColumn(guess, found(F.col("text")))
            .withColumns(dict(zip(names, (F.when(readable, F.col(guess)["lang"]).otherwise(UNKNOWN),
                                          F.when(readable, F.col(guess)["score"]).otherwise(0.0),
                                          readable & F.col(guess)["familiar"]))))
            .drop(guess))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without rows whose text is in no language that the labelled rows teach."""
    names = spare(docs, "lang", "score", "familiar")
    return guessed(docs, learn(docs), *names).where(F.col(names[-1])).select(*own_columns(docs))
