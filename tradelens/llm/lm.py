"""Log-bilinear language model over word classes, with exact corpus counts.

Frequent words are classes of their own; all other words share classes by
their endings. The model predicts the class of a token from the classes before
it (each position scales the class vectors in its own way), and corpus counts
split a class's probability among its words. Training is noise-contrastive and
reads every text once: tasks learn side by side from the same parameters, which
are averaged before the next share of the texts. Scoring normalises over all
classes by batched matrix products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import documents, fold, own_columns, spare, stored
from tradelens.llm.textarrays import chunks, lists, running_hash, span_hash, words

#: Classes: the end of a text, frequent words, and groups of words with like endings.
WORD_CLASSES = 191
ENDINGS = 64
CLASSES = 1 + WORD_CLASSES + ENDINGS
#: Tokens of context and length of the class vectors.
CONTEXT = 4
WIDTH = 16
NOISE = 64
BATCH = 1024
#: Shares of the texts after which the tasks' parameters are averaged.
SHARES = 4
#: Tokens that make another task worthwhile: one with few tokens learns little by itself.
TOKENS_PER_TASK = 1 << 20
#: Tasks that add up the parameters of all others.
ADDING_TASKS = 8
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 1 << 17
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1 << 20


@dataclass
class ClassModel:
    """``inputs`` has one more row than there are classes: the place before a text."""
    inputs: np.ndarray
    scales: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hash, ending class, row) of all words."""
    starts, ends, rows = words(data, offsets)
    sums = running_hash(data)
    last = span_hash(sums, np.maximum(starts, ends - 2), ends)
    return span_hash(sums, starts, ends).view(np.int64), (last % np.uint64(ENDINGS)).astype(np.int64) + 1 + WORD_CLASSES, rows


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts: word hash, class by ending, occurrences."""
    def count(batches):
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                word, ending, _ = tokens(data, offsets)
                if len(word):
                    word, first, n = np.unique(word, return_index=True, return_counts=True)
                    held.append(pd.DataFrame({"word": word, "ending": ending[first], "n": n}))
                    size += len(word)
                if size > HELD_WORDS:
                    held = [pd.concat(held).groupby(["word", "ending"], as_index=False, sort=False)["n"].sum()]
                    size = len(held[0])
                    if size > HELD_WORDS // 2:
                        yield pa.RecordBatch.from_pandas(held[0], preserve_index=False)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pandas(pd.concat(held).groupby(["word", "ending"], as_index=False, sort=False)["n"].sum(), preserve_index=False)

    return (docs.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int) -> np.ndarray:
    """``values`` by sorted ``keys``; ``default`` for a key that isn't there."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], default)


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes before each token, nearest first; ``CLASSES`` stands before a text.

    ``first`` holds the position of the first token of each token's text.
    """
    place = np.arange(len(classes))
    back = place[:, None] - np.arange(1, CONTEXT + 1)
    return np.where(back >= first[:, None], classes[np.maximum(back, 0)], CLASSES)


def parts(values: np.ndarray) -> list[np.ndarray]:
    """Views of a flat parameter vector, in the order of ``ClassModel``."""
    shapes = ((CLASSES + 1, WIDTH), (CONTEXT, WIDTH), (CLASSES, WIDTH), (CLASSES,))
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(values, ends[:-1]), shapes)]


def untrained(noise: np.ndarray, seed: int = 3) -> np.ndarray:
    """Two rows: the first parameters, and the squared slopes that AdaGrad adds up."""
    random = np.random.default_rng(seed)
    values = [random.normal(0, 0.3, (CLASSES + 1, WIDTH)), np.full((CONTEXT, WIDTH), 1 / CONTEXT),
              random.normal(0, 0.1, (CLASSES, WIDTH)), np.log(noise)]
    flat = np.concatenate([v.ravel() for v in values])
    return np.stack([flat, np.full_like(flat, 1e-2)]).astype(np.float32)


def add_rows(rows: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """The sum of the ``rows`` of each place below ``size``."""
    cells = place[:, None] * WIDTH + np.arange(WIDTH)
    return np.bincount(cells.ravel(), rows.ravel(), size * WIDTH).reshape(size, WIDTH)


def train(state: np.ndarray, noise: np.ndarray, classes: np.ndarray, first: np.ndarray, random: np.random.Generator) -> None:
    """Change ``state`` by noise-contrastive AdaGrad steps over all tokens."""
    inputs, scales, outputs, bias = parts(state[0])
    log_noise = np.log(NOISE * noise).astype(np.float32)
    before = contexts(classes, first)
    order = random.permutation(len(classes))
    for start in range(0, len(order), BATCH):
        at = order[start:start + BATCH]
        target, context = classes[at], before[at]
        sampled = random.choice(CLASSES, NOISE, p=noise)
        vectors, chosen, others = inputs[context], outputs[target], outputs[sampled]
        predicted = np.einsum("bcw,cw->bw", vectors, scales)
        # Each token is told apart from the same NOISE samples of the class frequencies.
        real = np.einsum("bw,bw->b", predicted, chosen) + bias[target] - log_noise[target]
        fake = predicted @ others.T + bias[sampled] - log_noise[sampled]
        up = -1 / (1 + np.exp(np.clip(real, -30, 30))) / len(at)
        down = 1 / (1 + np.exp(-np.clip(fake, -30, 30))) / len(at)
        to_predicted = down @ others + up[:, None] * chosen
        to_inputs = add_rows((to_predicted[:, None] * scales).reshape(-1, WIDTH), context.ravel(), CLASSES + 1)
        to_outputs = add_rows(np.concatenate([up[:, None] * predicted, down.T @ predicted]), np.concatenate([target, sampled]), CLASSES)
        to_bias = np.bincount(np.concatenate([target, sampled]), np.concatenate([up, down.sum(axis=0)]), CLASSES)
        change = np.concatenate([to_inputs.ravel(), np.einsum("bw,bcw->cw", to_predicted, vectors).ravel(), to_outputs.ravel(), to_bias])
        state[1] += change**2
        state[0] -= 0.1 * change / np.sqrt(state[1])


def fit(texts: DataFrame, noise: np.ndarray, n_tokens: int, keys: np.ndarray, values: np.ndarray) -> ClassModel:
    """Learn from every text of (doc_id, text), given the share of each class in all tokens.

    ``keys`` and ``values`` hold the words that are classes of their own.
    """
    state = untrained(noise)
    schema = "task int, tokens long, state array<double>"

    def row(task: int, tokens: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), pa.array([tokens], pa.int64()), lists(total.ravel(), np.array([total.size]))],
                                          ["task", "tokens", "state"])

    def total(batches):
        """One row with the sums, if there are any rows."""
        tokens, sums = 0, None
        for batch in batches:
            for n, values in zip(batch["tokens"].to_pylist(), batch["state"]):
                values = values.values.to_numpy()
                tokens, sums = tokens + n, values if sums is None else sums + values
        if sums is not None:
            yield row(0, tokens, sums)

    for share in range(SHARES):
        shared = texts.sparkSession.sparkContext.broadcast((state, noise, keys, values))

        def learn(batches, share=share, shared=shared):
            start, noise, keys, values = shared.value
            own, tokens, task = start.copy(), 0, TaskContext.get().partitionId()
            random = np.random.default_rng([share, task])
            for batch in batches:
                for _, data, offsets in chunks(batch["text"]):
                    classes, _, _, first = text_classes(data, offsets, keys, values)
                    train(own, noise, classes, first, random)
                    tokens += len(classes)
            if tokens:
                yield row(task, tokens, own.astype(float) * tokens)

        part = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARES)) == share).select("text")
        learned = part.coalesce(max(1, n_tokens // TOKENS_PER_TASK)).mapInArrow(learn, schema)
        # In the order of tasks, so that sums are the same on every run.
        sums = learned.repartition(ADDING_TASKS, "task").sortWithinPartitions("task").mapInArrow(total, schema).toArrow()
        for batch in total(sums.to_batches()):
            state = (batch["state"].values.to_numpy() / batch["tokens"][0].as_py()).reshape(state.shape).astype(np.float32)
    return ClassModel(*parts(state[0]))


def log_probabilities(model: ClassModel, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's class, normalised over all classes."""
    out = np.empty(len(classes), np.float64)
    scaled = [model.inputs * s for s in model.scales]
    for start in range(0, len(classes), BATCH):
        end = min(start + BATCH, len(classes))
        low = max(0, start - CONTEXT)
        before = contexts(classes[low:end], np.maximum(first[low:end] - low, 0))[start - low:]
        predicted = sum(s[before[:, c]] for c, s in enumerate(scaled))
        energy = predicted @ model.outputs.T + model.bias
        energy -= energy.max(axis=1, keepdims=True)
        chosen = energy[np.arange(end - start), classes[start:end]]
        np.exp(energy, out=energy)
        out[start:end] = chosen - np.log(energy.sum(axis=1))
    return out


def text_classes(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens with each text's end: (class, row, word hash, position of the text's first token).

    The hash of an end is 0.
    """
    word, ending, rows = tokens(data, offsets)
    n = len(offsets) - 1
    lengths = np.bincount(rows, minlength=n) + 1
    ends = np.cumsum(lengths) - 1
    inner = np.ones(lengths.sum(), bool)
    inner[ends] = False
    classes, hashes = np.zeros(len(inner), np.int64), np.zeros(len(inner), np.int64)
    own = lookup(keys, values, word, 0)
    classes[inner] = np.where(own > 0, own, ending)
    hashes[inner] = word
    return classes, np.repeat(np.arange(n), lengths), hashes, np.repeat(ends + 1 - lengths, lengths)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with how likely each whole text is.

    Adds n_tokens, n_known, train_tokens, base_score (unigram, half a count
    added) and score (the class model times the word's share of its class),
    both log10. Null texts count as empty: their only token is the end. Rows
    are scored one by one, so null ids and repeated rows do no harm. Extra
    columns stay, but for those named like the added ones, which are replaced.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    n_texts = training.count()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    word, n = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    own = np.zeros(len(word), np.int64)
    own[:WORD_CLASSES] = np.arange(1, len(own[:WORD_CLASSES]) + 1)
    order = np.argsort(word)
    word, n, own = word[order], n[order], own[order]
    names = [int(w) for w in word[own > 0]]
    # Words and occurrences by ending, without the words that are classes of their own.
    totals = np.zeros((CLASSES, 2))
    distinct = n_words = 0
    for row in (counts.groupBy("ending", F.col("word").isin(names).alias("own"))
                .agg(F.count("*").alias("v"), F.sum("n").alias("n")).collect()):
        distinct, n_words = distinct + row.v, n_words + row.n
        if not row.own:
            totals[row.ending] = row.n, row.v
    train_tokens = n_words + n_texts
    distinct += n_texts > 0
    share = np.log10(totals[:, 0] + 0.5 * (totals[:, 1] + 1))

    class_keys, class_values = word[own > 0], own[own > 0]
    frequency = totals[:, 0].copy()
    frequency[0] = n_texts
    frequency[own[own > 0]] = n[own > 0]
    noise = (frequency + 0.5) / (frequency.sum() + 0.5 * CLASSES)
    model = fit(training, noise, train_tokens, class_keys, class_values)
    shared = spark.sparkContext.broadcast((word, n, own, class_keys, class_values, share, n_texts, model))

    def measure(text: pa.Array) -> pa.Array:
        word, n, own, class_keys, class_values, share, n_texts, model = shared.value
        parts = {k: [] for k in ("n_tokens", "n_known", "base", "model")}
        rare, rare_counts = [np.zeros(0, np.int64)], []
        for _, data, offsets in chunks(text):
            size = len(offsets) - 1
            classes, rows, hashes, first = text_classes(data, offsets, class_keys, class_values)
            count = lookup(word, n, hashes, 0)
            count[classes == 0] = n_texts
            unseen = (count == 0)
            held = np.where(unseen, 0, np.log10(count + 0.5))
            split = classes > WORD_CLASSES
            value = log_probabilities(model, classes, first) / math.log(10)
            value[split] += held[split] - share[classes[split]]
            parts["n_tokens"].append(np.bincount(rows, minlength=size))
            parts["n_known"].append(np.bincount(rows, ~unseen, size).astype(np.int64))
            parts["base"].append(np.bincount(rows, held, size))
            parts["model"].append(np.bincount(rows, value, size))
            rare.append(hashes[unseen])
            rare_counts.append(np.bincount(rows[unseen], minlength=size))
        columns = [pa.array(np.concatenate(v) if v else []) for v in parts.values()]
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        columns = [c.cast(t) for c, t in zip(columns, types)]
        rest = lists(np.concatenate(rare), np.concatenate([np.zeros(0, np.int64), *rare_counts]))
        return pa.StructArray.from_arrays([*columns, rest], [*parts, "rare"])

    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    found, row, known, total = spare(docs, "found", "row", "known", "sum")
    measured = stored(
        docs.withColumn(found, F.arrow_udf(measure, "struct<n_tokens:long,n_known:long,base:double,model:double,rare:array<long>>")("text"))
        .drop("text").withColumn(row, F.monotonically_increasing_id()), "text-scores")
    rest = (measured.select(row, F.explode(F.col(found)["rare"]).alias("word"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy(row).agg(F.count("n").alias(known), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias(total)))
    tail = F.coalesce(total, F.lit(0.0))
    return measured.join(rest, row, "left").select(
        *own_columns(docs.drop("text")),
        F.col(found)["n_tokens"].alias("n_tokens"),
        (F.col(found)["n_known"] + F.coalesce(known, F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col(found)["base"] + tail - F.col(found)["n_tokens"] * math.log10(train_tokens + 0.5 * (distinct + 1))).alias("base_score"),
        (F.col(found)["model"] + tail).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Model score of every document, learned from four of five folds."""
    docs = documents(spark, folder).select("doc_id", "text", (fold(F.col("doc_id"), 5) == 1).alias("held_out"))
    return score_texts(docs, docs.where(~F.col("held_out")).select("doc_id", "text"))
