"""Detection of benchmark questions in documents, also with changed values.

Names, numbers and units become typed placeholders, so that a question and a
version of it with other values have the same template. Windows of templates
are joined by hash. The values behind the placeholders must then correspond:
the same value in the question stands for the same value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import WORD_GAP, documents, own_columns, spare, stored

WINDOW = 8
#: Words besides names, numbers and units that a shorter question needs, to be told from other text when its values differ.
LEAST_FIXED = 2
#: Share of a question's windows that a document must hold, and of its values that must correspond.
LEAST_COVERAGE = 0.5
LEAST_CONSISTENT = 0.8
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "ml", "l", "s", "min", "h", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "miles", "feet", "inches", "meters", "liters", "grams", "pounds", "dollars", "euros", "cents", "percent")
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|"


def split_words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), WORD_GAP, -1)


def plain_words(text: Column) -> Column:
    """The words in lower case, without punctuation."""
    return split_words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + PUNCTUATION, "abcdefghijklmnopqrstuvwxyz"))


def end_marks(text: Column) -> Column:
    """For each of the ``plain_words`` the mark that ends a sentence behind it, or an empty text."""
    text = F.regexp_replace(text, r"[\x20\x09-\x0D]+([.!?])", "$1")
    words = F.filter(split_words(text), lambda w: F.translate(w, PUNCTUATION, "") != "")
    return F.transform(words, lambda w: F.regexp_extract(w, r"([.!?])[^.!?\w]*$", 1))


def template_words(text: Column, short: bool = False) -> Column:
    """The ``plain_words`` with placeholders; capitals within a sentence tell names.

    A short question often follows a heading, a colon or a quotation mark, so for
    these a sentence also begins on a new line and behind such marks.
    """
    within = r"(?<=[\p{L}\p{N},;)'][\x20\x09])" if short else r"(?<=[^.!?\s][\x20\x09-\x0D])"
    text = F.regexp_replace(text, within + r"\p{Lu}\p{Ll}+", NAME)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    text = F.regexp_replace(text, NUMBER + r"([\x20\x09-\x0D]?)(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")\b", NUMBER + "$1" + UNIT)
    return plain_words(text)


def window_hashes(words: Column, size: Column) -> Column:
    """A hash for each run of ``size`` words; a shorter text has none."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda all_: F.when(F.size(all_) >= size, F.transform(
        F.sequence(F.lit(1), F.size(all_) - size + 1), lambda i: F.xxhash64(F.slice(all_, i, size)))))[0]


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, row, item_id, coverage, changed): benchmark items that documents hold.

    ``row`` names the document row by its content; ``changed`` tells that values
    differ. Case and punctuation don't count. An item of fewer than ``WINDOW``
    words must stand in the document as a whole; with other values it is found
    if ``LEAST_FIXED`` of its words are no values and the same mark ends the
    sentence. Null texts hold nothing. Repeated rows give one result.
    """
    text, placeholder = F.col("text"), f"[{NUMBER}{UNIT}{NAME}]"
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    forms = {True: [template_words(text, short=True), plain_words(text)], False: [template_words(text)]}
    short = F.size("words") < WINDOW
    windows = (items.withColumns({"words": plain_words(text), "marks": end_marks(text)}).where("words != array('')")
               .withColumns({"size": F.least(F.size("words"), F.lit(WINDOW)), "forms": F.when(short, F.array(*forms[True])).otherwise(F.array(*forms[False]))})
               .withColumn("template", F.get("forms", F.lit(0))).withColumn("form", F.explode("forms")))
    windows = stored(windows.select("item_id", "words", "template", "marks", "size", F.posexplode(window_hashes(F.col("form"), F.col("size"))).alias("item_place", "window"))
                     .select("item_id", "item_place", "window", "size", F.size("words").alias("n_words"), F.element_at("marks", -1).alias("item_mark"),
                             F.slice("words", F.col("item_place") + 1, F.col("size")).alias("item_words"),
                             F.slice("template", F.col("item_place") + 1, F.col("size")).alias("template")), "benchmark-windows")
    wanted = stored(windows.select("window", "size").distinct(), "benchmark-hashes")
    row = F.xxhash64("doc_id", "text")
    hits = None
    for size in sorted({WINDOW, *(r["size"] for r in wanted.select("size").distinct().collect())}):
        for form in forms[size < WINDOW]:
            places = F.posexplode(window_hashes(form, F.lit(size))).alias("place", "window")
            held = docs.select(row.alias("row"), places).join(wanted.where(F.col("size") == size), "window")
            hits = held if hits is None else hits.union(held)
    # One row for each document, so that a long text isn't repeated for each of its hits.
    hits = stored(hits.groupBy("row").agg(F.collect_set(F.struct("place", "window", "size")).alias("hits")), "benchmark-hits")
    opened = (docs.select("doc_id", row.alias("row"), "text").join(stored(hits.select("row"), "hit-rows"), "row").dropDuplicates(["row"])
              .select("doc_id", "row", plain_words(text).alias("words"), end_marks(text).alias("marks")))
    opened = stored(opened, "hit-documents")
    found = (opened.join(hits, "row").select("doc_id", "row", F.explode(F.transform("hits", lambda h: F.struct(
        h["place"].alias("place"), h["window"].alias("window"), h["size"].alias("size"), F.slice("words", h["place"] + 1, h["size"]).alias("words"),
        F.get("marks", h["place"] + h["size"] - 1).alias("mark")))).alias("hit")).select("doc_id", "row", "hit.*"))
    fixed = F.size(F.filter("template", lambda w: ~w.rlike(placeholder)))
    found = found.join(windows, ["window", "size"]).where(
        (F.col("size") == WINDOW) | (F.col("words") == F.col("item_words")) | ((fixed >= LEAST_FIXED) & (F.col("mark") == F.col("item_mark"))))
    slots = F.filter(F.arrays_zip("template", "item_words", "words"), lambda s: s["template"].rlike(placeholder))
    values = F.transform(slots, lambda s: F.struct(s["item_words"].alias("item"), s["words"].alias("here")))
    merged = lambda column: F.array_distinct(F.flatten(F.collect_list(column))).alias(column)
    shifts = stored(found.select("doc_id", "row", "item_id", "n_words", (F.col("place") - F.col("item_place")).alias("shift"),
                                 F.array("item_place").alias("places"), values.alias("values"))
                    .groupBy("row", "item_id", "n_words", "shift").agg(F.first("doc_id").alias("doc_id"), merged("places"), merged("values")), "benchmark-matches")

    # A document can hold an item several times with other values. Windows belong together if they are shifted alike,
    # or, as words may be added or left out, by less than the item's length; else the document is taken as a whole.
    near = lambda start: F.floor((F.col("shift") + start) / F.col("n_words"))
    groups = [F.lit(0).cast("long"), F.col("shift").cast("long"), near(F.lit(0)), near(F.col("n_words") / 2)]
    groups = F.array(*[F.struct(F.lit(k).alias("kind"), g.alias("at")) for k, g in enumerate(groups)])
    once = F.filter(F.array_distinct("values.item"), lambda v: F.size(F.filter("values", lambda s: s["item"] == v)) == 1)
    return (shifts.withColumn("group", F.explode(groups)).groupBy("row", "item_id", "n_words", "group")
            .agg(F.first("doc_id").alias("doc_id"), merged("places"), merged("values"))
            .withColumns({"coverage": F.size("places") / F.greatest(F.col("n_words") - WINDOW + 1, F.lit(1)),
                          "consistent": F.when(F.size("values") == 0, 1.0).otherwise(F.size(once) / F.greatest(F.size(F.array_distinct("values.item")), F.lit(1))),
                          "changed": F.exists("values", lambda s: s["item"] != s["here"])})
            .where((F.col("coverage") >= LEAST_COVERAGE) & (F.col("consistent") >= LEAST_CONSISTENT))
            .groupBy("row", "item_id").agg(F.first("doc_id").alias("doc_id"), F.min(F.struct((-F.col("coverage")).alias("less"), "changed")).alias("best"))
            .select("doc_id", "row", "item_id", (-F.col("best.less")).alias("coverage"), "best.changed"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_questions(documents(spark, folder), read_benchmark(spark, folder)).drop("row")


def without_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    row, = spare(docs, "row")
    leaks = stored(find_questions(docs, benchmark).select(F.col("row").alias(row)).distinct(), "leaking-documents")
    return docs.withColumn(row, F.xxhash64("doc_id", "text")).join(leaks, row, "left_anti").select(*own_columns(docs))
