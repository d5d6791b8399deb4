"""Mixing of sources to target weights by Poisson replication.

Each source has a target weight; its documents must be repeated, on average,
weight * all documents / documents of the source times. Every document draws
its count from a Poisson distribution with that mean: a hash of the document
and the seed picks the quantile, so every run repeats the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import documents, spare, stored

#: Sources are weighted by their size to this power; below 1, small sources gain.
FLATTENING = 0.7
#: Larger means are drawn as sums, since exp(-mean) would vanish.
LARGEST_MEAN = 64.0
SEED = 17


def target_rates(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """(source, rate): mean repetitions per document of each source.

    ``weights`` (source, weight) names the mix; without it, weights follow the
    flattened sizes. Sources without a positive weight get rate 0. A null
    source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n", F.lit(FLATTENING)))
    else:
        chosen = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumn(
            "weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    weighted = stored(weighted, "source-weights")
    total = weighted.agg(F.sum("n").alias("all_docs"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(total).select("source", F.when(
        F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_docs") / F.col("n")).otherwise(0.0).alias("rate"))


def quantiles(mean: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... until nothing is left."""
    last = (mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))
    step = lambda s, k: F.struct((s["p"] * mean / k).alias("p"), (s["sum"] + s["p"] * mean / k).alias("sum"),
                                 F.concat(s["all"], F.array(s["sum"] + s["p"] * mean / k)).alias("all"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["all"])


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def replicate(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` repeated by their drawn counts, in a random order over all partitions.

    ``copy`` numbers the repetitions of a document from 0 (a column of that
    name is replaced). Equal rows draw the same count. Null ids and texts are
    drawn like any other value.
    """
    docs = docs.drop("copy")
    source, n_parts, steps, name, count, order = spare(docs, "source", "parts", "quantiles", "name", "count", "order")
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    drawn = stored(rates.select(F.col("source").alias(source), parts.alias(n_parts), quantiles(F.col("rate") / parts).alias(steps)), "source-rates")
    drawn_count = F.aggregate(F.sequence(F.lit(1), F.col(n_parts)), F.lit(0), lambda total, part: total + F.size(F.filter(
        steps, lambda q: q <= uniform(F.col(name), part, F.lit(seed)))))
    copies = (docs.withColumn(name, F.xxhash64("doc_id", "text"))
              .join(drawn, F.col("source").eqNullSafe(F.col(source)))
              .withColumn(count, drawn_count).where(F.col(count) > 0)
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col(count) - 1)))
              .withColumn(order, F.xxhash64(name, "copy", F.lit(seed))))
    return (copies.drop(source, n_parts, steps, name, count)
            .repartition(order).sortWithinPartitions(order).drop(order))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the target mix of sources."""
    return mix_sources(documents(spark, folder))


def mix_sources(docs: DataFrame) -> DataFrame:
    return replicate(docs, target_rates(docs))
