"""Near-duplicate documents by exact Jaccard similarity of word n-grams.

Documents with the same set of shingles count as one. Similar sets are first
brought into groups: sets that agree in a min-hash are compared with one leader
each, and connected ones form a group. A token-group matrix then holds which
groups use which of their rarer tokens. The tokens that a set shares with a
group bound its overlap with every member, and only groups that can hold a
similar set are opened. No link between two groups is lost: sets that are
similar enough always share a known number of their rarest tokens, whatever
order of rarity is used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import documents, membership, own_columns, spare, stored
from tradelens.llm.components import components
from tradelens.llm.textarrays import chunks, in_filter, lists, mix, running_hash, shingle_hashes, span_hash, words

SHINGLE_WORDS = 5
#: Least similarity in percent.
LEAST_PERCENT = 75
MIN_HASHES = 6
#: Counters of the sketch that tells common shingles from rare ones, and their blocks.
SKETCH_BITS = 18
SKETCH_BLOCK = 1 << 12
#: One in so many tokens of a set must be among the rare tokens that a similar set shares.
SHARED_PART = 16
#: 64-bit words of the parity sketch of a set.
PARITY_WORDS = 16

_SUMMARY = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("signs", pa.list_(pa.int64())),
                      ("block", pa.int32()), ("counts", pa.list_(pa.int64()))])


def shingles(column: pa.Array):
    """(first row, texts, shingle hashes, rows) of successive runs of texts."""
    for row, data, offsets in chunks(column):
        starts, ends, rows = words(data, offsets)
        hashes = span_hash(running_hash(data), starts, ends)
        yield row, len(offsets) - 1, *shingle_hashes(hashes, rows, len(offsets) - 1, SHINGLE_WORDS)


def per_row(ufunc: np.ufunc, values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``ufunc`` over the values of each row, 0 for a row without any."""
    out = np.zeros(n, np.uint64)
    if len(values):
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        out[rows[first]] = ufunc.reduceat(values, first)
    return out


def node_ids(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """64-bit name of each text's set of shingles."""
    return mix(per_row(np.add, mix(hashes), rows, n) ^ per_row(np.bitwise_xor, hashes, rows, n)).view(np.int64)


def summarise(batches):
    """A row for each document, and this task's sketch of shingle counts in blocks."""
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        ids = batch["doc_id"]
        for row, n, hashes, rows in shingles(batch["text"]):
            sketch += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(sketch))
            signs = np.stack([per_row(np.minimum, mix(hashes ^ np.uint64(k * 0x632BE59BD9B4E019 % 2**64)), rows, n)
                              for k in range(1, MIN_HASHES + 1)], axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids[row:row + n], pa.array(np.bincount(rows, minlength=n)), pa.array(node_ids(hashes, rows, n)),
                lists(signs.ravel(), np.full(n, MIN_HASHES)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))], schema=_SUMMARY)
    blocks = len(sketch) // SKETCH_BLOCK
    yield pa.RecordBatch.from_arrays([*(pa.nulls(blocks, f.type) for f in list(_SUMMARY)[:4]), pa.array(np.arange(blocks, dtype=np.int32)),
                                      lists(sketch, np.full(blocks, SKETCH_BLOCK))], schema=_SUMMARY)


def rarity(summary: DataFrame) -> np.ndarray:
    """For each counter, how common its shingles are: 0 near the median, one more for each doubling.

    Counts are added block by block, first over hundreds of tasks, then over their sums.
    """
    def total(rows: pa.Table) -> pa.Table:
        counts = sum(np.asarray(c.flatten()).reshape(-1, SKETCH_BLOCK).sum(axis=0) for c in rows["counts"].chunks)
        return pa.table({"block": rows["block"][:1], "counts": lists(counts, np.array([SKETCH_BLOCK]))})

    parts = summary.where("block is not null").select("block", "counts", F.floor(F.spark_partition_id() / 256).alias("part"))
    sums = (parts.groupBy("block", "part").applyInArrow(total, "block int, counts array<long>")
            .groupBy("block").applyInArrow(total, "block int, counts array<long>").orderBy("block").toArrow())
    counts = np.concatenate([np.asarray(c.flatten()) for c in sums["counts"].chunks])
    usual = max(float(np.median(counts)), 4.0)
    return np.clip(np.log2(np.maximum(counts, 1) / usual), 0, 15).astype(np.uint16)


def parities(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each set and slot, whether an odd number of its shingles falls there, as bits.

    Every slot in which two sets differ takes at least one shingle that only one of them has.
    """
    width = PARITY_WORDS * 64
    odd = np.bincount(rows * width + (hashes & np.uint64(width - 1)).astype(np.int64), minlength=n * width) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def may_be_similar(one: str, other: str, sizes: Column) -> Column:
    """False only if the parity sketches prove that two sets differ too much."""
    differ = sum((F.bit_count(F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))) for k in range(PARITY_WORDS)), F.lit(0))
    return differ * (100 + LEAST_PERCENT) <= sizes * (100 - LEAST_PERCENT)


def similar_enough(both, left, right):
    return both * 100 >= (left + right - both) * LEAST_PERCENT


def confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets of shingles are similar enough."""
    pairs = stored(pairs, "set-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(sets.join(nodes, "node").select("node", F.col("first_id").alias("doc_id")), "opened-ids")
    # The filter keeps most other texts out of the shuffle; the join makes the choice exact.
    shared = docs.sparkSession.sparkContext.broadcast(membership(wanted.select("doc_id")))
    may_be = F.arrow_udf(lambda ids: pa.array(in_filter(shared.value, ids.to_numpy())), "boolean")

    def tokens(text: pa.Array) -> pa.Array:
        out, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, n, hashes, rows in shingles(text):
            out.append(hashes.view(np.int64))
            counts.append(np.bincount(rows, minlength=n))
        return lists(np.concatenate(out), np.concatenate(counts))

    opened = (docs.where(may_be("doc_id")).select("doc_id", F.arrow_udf(tokens, "array<long>")("text").alias("tokens"))
              .join(wanted.hint("merge"), "doc_id").select("node", "tokens"))
    opened = stored(opened, "opened-sets")
    side = lambda name: opened.select(F.col("node").alias(name), F.col("tokens").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(similar_enough(both, F.size("of_a"), F.size("of_b"))).select("a", "b"))


def rare_tokens(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(node, n, unusual, parity, tokens): the rarest shingles of each document, and how many are in no way common.

    There are so many that a similar set shares at least 1 + n / SHARED_PART
    of them, with n the size of the smaller set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def pick(text: pa.Array) -> pa.Array:
        nodes, sizes, unusual, parity, out, counts = ([np.zeros(0, np.int64)] for _ in range(6))
        for _, n, hashes, rows in shingles(text):
            size = np.bincount(rows, minlength=n)
            nodes.append(node_ids(hashes, rows, n))
            sizes.append(size)
            level = shared.value[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
            unusual.append(np.bincount(rows[level == 0], minlength=n))
            parity.append(parities(hashes, rows, n))
            order = np.argsort(rows.astype(np.uint16) * np.uint16(16) + level, kind="stable")
            keep = np.minimum(size - -(-size * LEAST_PERCENT // 100) + 1 + size // SHARED_PART, size)
            place = np.arange(len(rows)) - (np.cumsum(size) - size)[rows]
            out.append(hashes[order][place < keep[rows]].view(np.int64))
            counts.append(keep)
        parity = np.concatenate(parity)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(unusual)),
                                           lists(parity, np.full(len(text), PARITY_WORDS)),
                                           lists(np.concatenate(out), np.concatenate(counts))], ["node", "n", "unusual", "parity", "tokens"])

    return docs.select(F.arrow_udf(pick, "struct<node:long,n:long,unusual:long,parity:array<long>,tokens:array<long>>")("text").alias("p")).select("p.*").where("n > 0")


def leader_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the leader of the sets that agree with it in a min-hash, if their sizes allow a link.

    The leader has the fewest unusual shingles: among edited copies of a text
    it is closest to the original, and so similar to most of them.
    """
    signs = sets.select("node", "n", "unusual", F.posexplode("signs").alias("place", "sign"))
    leaders = (signs.groupBy("place", "sign").agg(F.min(F.struct("unusual", "node", "n")).alias("leader"), F.min("node").alias("first"), F.max("node").alias("last"))
               .where("first < last"))
    return (signs.join(leaders, ["place", "sign"]).where("node != leader.node")
            .where(F.least("n", "leader.n") * 100 >= F.greatest("n", "leader.n") * LEAST_PERCENT)
            .select(F.col("node").alias("a"), F.col("leader.node").alias("b")).distinct())


def group_pairs(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets from different groups that may be similar, found with the token-group matrix."""
    own = rare.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    used = (own.select("group", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token"))
    used = stored(used, "shared-tokens")
    shared = rare.sparkSession.sparkContext.broadcast(membership(used))

    def places(tokens: pa.Array) -> pa.Array:
        """Places in the list of the tokens that other groups may use."""
        counts = np.diff(tokens.offsets.to_numpy())
        rows = np.repeat(np.arange(len(tokens)), counts)
        hit = in_filter(shared.value, tokens.flatten().to_numpy())
        place = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
        return lists(place[hit].astype(np.int32), np.bincount(rows[hit], minlength=len(tokens)))

    # A set shares none of the tokens before its first common one, so it is similar only to sets up to this size.
    largest = lambda both: F.floor(both * (100 + LEAST_PERCENT) / LEAST_PERCENT + 1e-6) - F.col("n")
    limit = F.least("n", largest(F.col("n") - F.get("places", F.lit(0))))
    # Counting needs only the first tokens that two sets share, at most 1 + n / SHARED_PART of them. A token in
    # place i is one of these only in sets that share no more than that many tokens before it and n - i from it on.
    reach = lambda i: largest(F.col("n") - i + F.floor(F.col("n") / SHARED_PART))
    needed = F.floor(F.ceil(F.col("n") * LEAST_PERCENT / 100) / SHARED_PART) + 1
    rows = (own.withColumn("places", F.arrow_udf(places, "array<int>")("tokens")).withColumn("limit", limit)
            .where((F.size("places") >= needed) & (F.col("limit") * 100 >= F.col("n") * LEAST_PERCENT))
            .select("node", "n", "group", "limit", F.explode(F.transform("places", lambda i: F.struct(F.get("tokens", i).alias("token"), reach(i).alias("reach")))).alias("use"))
            .select("node", "n", "group", "limit", "use.*").where(F.col("reach") * 100 >= F.col("n") * LEAST_PERCENT)
            .join(used, "token", "left_semi"))
    rows = stored(rows, "token-rows")
    matrix = rows.groupBy("token", F.col("group").alias("other")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("reach").alias("far"))
    opened = (rows.join(matrix, "token").where("group != other and least <= limit and least <= reach and n <= far")
              .where(F.col("most") * 100 >= F.col("n") * LEAST_PERCENT)
              .groupBy("node", "n", "limit", "other").agg(F.count("*").alias("shared")).where(F.col("shared") >= needed))
    members = rows.select("group", "node").distinct().join(own.select("node", "n", "parity"), "node").select(
        F.col("group").alias("other"), F.col("node").alias("member"), F.col("n").alias("size"), F.col("parity").alias("member_parity"))
    return (opened.join(own.select("node", "parity"), "node").join(members, "other")
            .where("size <= limit and (size < n or member < node)")
            .where(F.col("size") * 100 >= F.col("n") * LEAST_PERCENT)
            .where(may_be_similar("parity", "member_parity", F.col("n") + F.col("size")))
            .select(F.col("node").alias("a"), F.col("member").alias("b")).distinct())


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row's
    text. Rows without words link with nothing and keep their own id; so do
    rows with a null id, which stays null. Repeated rows are all returned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(docs.mapInArrow(summarise, "doc_id long, n long, node long, signs array<long>, block int, counts array<long>"), "shingle-summary")
    rows = summary.where("block is null")
    known = docs.where("doc_id is not null")
    rare = stored(rare_tokens(known, rarity(summary)).dropDuplicates(["node"]), "rare-tokens")
    sets = (rows.where("n > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("signs").alias("signs")))
    sets = stored(sets.join(rare.select("node", "unusual"), "node"), "shingle-sets")
    links = stored(confirmed(known, sets, leader_pairs(sets)), "leader-links")
    groups = stored(components(links), "similar-groups")
    more = confirmed(known, sets, group_pairs(rare, groups))
    joined = stored(components(links.union(more)), "components")
    least = (sets.select("node", "first_id").join(joined, "node").groupBy("component").agg(F.min("first_id").alias("component_id")))
    ids = stored(joined.join(least, "component").select("node", "component_id")
                 .union(sets.join(joined, "node", "left_anti").select("node", "first_id")), "component-ids")
    linked = rows.where("n > 0 and doc_id is not null").join(ids, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.union(rows.where("n = 0 or doc_id is null").select("doc_id", "n", "doc_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(documents(spark, folder))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs`` that links connect, directly or through others: that with the smallest id.

    Null ids come last. Rows without words link with nothing. Of several rows
    with the same id and text one stays, whatever their other columns hold.
    """
    row, = spare(docs, "row")
    name = F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(name.alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id").distinct()
    ids = docs.select(name.alias(row), "doc_id").groupBy(row).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    named = stored(groups.join(ids, row), "named-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = named.groupBy("component_id").agg(first.alias(row))
    others = stored(named.join(kept, row, "left_anti").select(row), "similar-documents")
    repeated = stored(named.where("n > 1").join(kept, row, "left_semi").select(row), "repeated-documents")
    docs_named = docs.withColumn(row, name)
    once = docs_named.join(others.union(repeated), row, "left_anti")
    return once.union(docs_named.join(repeated, row, "left_semi").dropDuplicates([row])).select(*own_columns(docs))
