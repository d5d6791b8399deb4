"""Quality rules for texts: counts that reveal junk, and likeness to trusted texts.

Words and runs of symbols, alone and in pairs, are hashed into a fixed number
of buckets. Two multinomial distributions over the buckets are counted, one
from trusted documents and one from all. A document's score is the mean
logarithm of their ratio over its n-grams; documents whose
n-grams are clearly rarer in trusted texts are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.common import WORD_GAP, documents, stored

#: Fewest words of a text, and the greatest share of words in repeated runs, in percent.
LEAST_WORDS = 50
MOST_REPEATED = 50
RUN = 3
FEW_RUNS = 32
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
#: A power of two.
BUCKETS = 1 << 14
#: Least mean log ratio of a text's n-grams: they may be a fifth rarer in trusted texts than in all.
LEAST_SCORE = -0.25
#: A run of visible characters other than ASCII symbols, or a run of these; the more frequent comes first.
TOKEN = r"[^\x00-/:-@\[-`{-\x7F]+|[!-/:-@\[-`{-~]+"


def once(value: Column, use) -> Column:
    """``use`` of a value that is computed once, although ``use`` names it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str) -> Column:
    """``text`` without these characters; for few of them, faster than a look-up of every character."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def word_hashes(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<long>")).otherwise(F.transform(F.split(trimmed, WORD_GAP, -1), lambda w: F.xxhash64(w)))


def repeated_words(words: Column) -> Column:
    """How many of the ``word_hashes`` lie in runs of ``RUN`` that occur more than once.

    Sorting brings equal runs together, so the work grows with n log n even if
    a long text repeats one run throughout.
    """
    run = lambda h: F.transform(h, lambda word, i: F.xxhash64(word, *(F.get(h, i + k) for k in range(1, RUN))))
    runs = once(words, lambda h: F.when(F.size(h) >= RUN, F.slice(run(h), 1, F.size(h) - RUN + 1)))

    def covered(runs, repeated):
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
        # A look-up in a few repeated runs is cheaper than sorting all; both leave the same places.
        placed = F.when(F.size(repeated) <= FEW_RUNS, F.filter(placed, lambda x: F.array_contains(repeated, x["run"]))).otherwise(placed)
        again = once(F.sort_array(placed), lambda s: F.filter(
            s, lambda x, k: x["run"].eqNullSafe(F.get(s, k - 1)["run"]) | x["run"].eqNullSafe(F.get(s, k + 1)["run"])))
        step = lambda p: F.transform(p, lambda x, k: F.least(F.lit(RUN), F.coalesce(F.get(p, k + 1) - x, F.lit(RUN))))
        return F.aggregate(once(F.sort_array(F.transform(again, lambda x: x["place"])), step), F.lit(0), lambda a, b: a + b)

    repeated = lambda r: F.array_distinct(once(F.sort_array(r), lambda s: F.filter(s, lambda x, k: x.eqNullSafe(F.get(s, k - 1)))))
    count = lambda r: once(repeated(r), lambda d: F.when(F.size(d) > 0, covered(r, d)))
    return F.coalesce(once(runs, count), F.lit(0)).cast("long")


def rule_columns(text: Column, words: Column) -> dict[str, Column]:
    """The counts behind the rules, from a text that is not null and its ``word_hashes``."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(without(text, SPACE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words)}


def token_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))


def bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1))


def gram_buckets(text: Column) -> Column:
    """The bucket of each token and of each pair of neighbours, the last one with the end."""
    pairs = lambda h: F.transform(h, lambda x, k: bucket(F.xxhash64(x, F.get(h, k + 1))))
    return once(token_hashes(text), lambda h: F.concat(F.transform(h, bucket), pairs(h)))


def mean_ratio(text: Column, ratios: Column) -> Column:
    """The mean of ``ratios`` over the ``gram_buckets`` of a text; 0 without any."""
    both = lambda h: F.transform(h, lambda x, k: F.get(ratios, bucket(x)) + F.get(ratios, bucket(F.xxhash64(x, F.get(h, k + 1)))))
    total = lambda h: F.aggregate(both(h), F.lit(0.0), lambda a, b: a + b)
    return once(token_hashes(text), lambda h: total(h) / F.greatest(2 * F.size(h), F.lit(1)))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: ``ratios``, for each bucket the log of its trusted share over its share of all n-grams.

    Every document is counted. ``BUCKETS`` n-grams shared out as in all
    documents are added to the trusted ones, so that few of them say little
    and none give ratios of 0.
    """
    # A merge join spills and scales with the texts, however many documents are trusted.
    marked = docs.join(trusted.select("doc_id", F.lit(True).alias("trusted")).distinct().hint("merge"), "doc_id", "left")
    # The outer form keeps Spark from hashing each text once more to leave out empty ones first.
    counts = (marked.select("trusted", F.explode_outer(gram_buckets(F.col("text"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("trusted")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"))
    counts = every.join(counts, "bucket", "left").fillna(0)
    total = lambda c: F.sum(c).over(Window.partitionBy())
    share = (F.col("n") + 1) / (total("n") + BUCKETS)
    ratio = F.log((F.col("trusted") / share + BUCKETS) / (total("trusted") + BUCKETS))
    pairs = counts.select("bucket", ratio.alias("ratio")).agg(F.array_sort(F.collect_list(F.struct("bucket", "ratio"))).alias("pairs"))
    return pairs.select(F.transform("pairs", lambda p: p["ratio"]).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The counts, score and verdict of each row of ``docs`` (doc_id, text).

    ``trusted`` (doc_id) names the documents to compare with. ``base_failed``
    tells that a text is short or repeats itself; ``kept`` that it isn't and
    that its ``score`` reaches ``least_score``. A null text has no words, and a
    text without words has score 0 and isn't kept. Repeated rows are judged
    and counted each; other columns are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratios = stored(log_ratios(docs, trusted), "gram-ratios")
    counts = rule_columns(F.col("text"), F.col("words"))
    # One row of a fixed number of buckets is sent to every task.
    judged = docs.withColumn("words", word_hashes(F.col("text"))).crossJoin(F.broadcast(ratios)).select(
        "doc_id", *(c.alias(name) for name, c in counts.items()), once(F.col("ratios"), lambda r: mean_ratio(F.col("text"), r)).alias("score"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score)).select(
        "doc_id", *counts, "base_failed", "kept", "score")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict of every document; those labelled as good are trusted."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return judge(documents(spark, folder), labels.where("quality = 1"))
