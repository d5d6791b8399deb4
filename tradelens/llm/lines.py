"""Removal of lines that many documents repeat.

Line counts are kept as sorted runs on levels. Each batch of documents adds a
run; when a level has ``RUNS_PER_LEVEL`` runs they are merged into one on the
next level. Lines that the merged runs already show in enough documents are
settled: later batches leave them out by an anti-join and store only the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import ascii_lower, documents, own_columns, spare, stored

#: A line in so many documents is removed from all of them.
LEAST_DOCUMENTS = 10
RUNS_PER_LEVEL = 3
#: Batches in which the rows of a table are added.
BATCHES = 4
SPACE = " \t\n\x0b\x0c\r"


def line_hashes(text: Column) -> Column:
    """One 64-bit hash per line, without outer white space and A-Z case; null for a blank line."""
    lines = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n", -1)
    return F.transform(lines, lambda line: F.when(F.btrim(line, F.lit(SPACE)) != "", F.xxhash64(F.btrim(line, F.lit(SPACE)))))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(row, hashes) of each document; ``row`` names it by its content, so repeated rows share it."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), line_hashes(F.col("text")).alias("hashes"))


class LineRuns:
    """In how many documents each line occurs, as sorted runs of (line, n)."""

    def __init__(self, least: int = LEAST_DOCUMENTS):
        self.least = least
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: DataFrame | None = None

    def _write(self, counts: DataFrame) -> DataFrame:
        return stored(counts.repartition("line").sortWithinPartitions("line"), "line-run")

    def _total(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy("line").agg(F.sum("n").alias("n"))

    def add(self, hashed: DataFrame) -> None:
        """Count the lines of a batch of ``hashed_lines``, once for each document."""
        lines = hashed.select(F.explode(F.array_distinct("hashes")).alias("line")).where("line is not null")
        counts = lines.groupBy("line").agg(F.count("*").alias("n"))
        if self.settled is not None:
            counts = counts.join(self.settled, "line", "left_anti")
        self.levels[0].append(self._write(counts))
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            merged = self._write(self._total(self.levels[level]))
            self.levels[level] = []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(merged)
            level += 1
            known = merged.where(F.col("n") >= self.least).select("line")
            self.settled = known if self.settled is None else self.settled.union(known).distinct()

    def repeated(self) -> DataFrame:
        """(line): the lines found in at least ``least`` documents of all batches."""
        total = self._total([run for level in self.levels for run in level])
        return stored(total.where(F.col("n") >= self.least).select("line"), "repeated-lines")


def repeated_lines(hashed: DataFrame) -> DataFrame:
    """(line): the lines that many of the ``hashed_lines`` share, added in batches by a hash of the row."""
    runs = LineRuns()
    for k in range(BATCHES):
        runs.add(hashed.where(F.pmod("row", F.lit(BATCHES)) == k))
    return runs.repeated()


def drop_repeated(docs: DataFrame, hashed: DataFrame, repeated: DataFrame, n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """``docs`` without repeated lines in ``text``, and with two columns that count all lines and the dropped ones.

    A null text counts as one empty line and becomes empty; a text that loses
    all lines becomes empty. Columns named like the counts are replaced, others stay.
    """
    row, of_row = spare(docs, "row", "places")
    places = (hashed.select("row", F.posexplode("hashes").alias("place", "line")).where("line is not null")
              .join(repeated, "line").groupBy("row").agg(F.collect_set("place").alias(of_row)))
    # A merge join spills and scales with the texts, however many of them have such lines.
    places = stored(places.withColumnRenamed("row", row), "repeated-places").hint("merge")
    # The inner lambda keeps the split lines, which would otherwise be split again for each line.
    rest = F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(of_row)), lambda i: F.get(lines, i)), "\n"))[0]
    return (docs.withColumn(row, F.xxhash64("doc_id", "text")).withColumn("text", F.coalesce("text", F.lit("")))
            .join(places, row, "left")
            .withColumns({n_lines: (F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"))) + 1).cast("long"),
                          n_dropped: F.coalesce(F.size(of_row), F.lit(0)).cast("long"),
                          "text": F.when(F.col(of_row).isNull(), F.col("text")).otherwise(rest)})
            .drop(row, of_row))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and a digest of the text that stays."""
    docs = documents(spark, folder).select("doc_id", "text")
    hashed = stored(hashed_lines(docs), "hashed-lines")
    return drop_repeated(docs, hashed, repeated_lines(hashed)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that many of them repeat; ``n_chars`` follows the new text, other columns stay."""
    hashed = stored(hashed_lines(docs), "hashed-lines")
    clean = drop_repeated(docs, hashed, repeated_lines(hashed), *spare(docs, "n_lines", "n_dropped"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*own_columns(docs))
