"""Quality rules against plain Python, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tradelens.llm import quality

SCHEMA = "doc_id long, text string, score string, ratios int, bucket int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "other", 1, 2) for k, t in texts], SCHEMA)


def plain(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a", "b", "é𝄞", " ", " ", "\n", "\t", "|", "&", "a b a ", " "]) for _ in range(draw.randrange(90))) for _ in range(250)]
    texts += [None, "", " \n\n", "x", "a a a a", "\na b\n a b\na b", "one two " * 40_000, " ".join(map(str, range(60_000)))]
    got = quality.judge(frame(spark, enumerate(texts)), frame(spark, [])).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
        assert r.kept == (not r.base_failed) and r.score == 0  # nothing is trusted, so nothing is compared


def test_score_is_the_mean_log_ratio(spark):
    texts = [(1, "Good words, good"), (2, "bad ## words"), (3, None), (3, "good"), (None, "##")]
    buckets = {r.text: r.b for r in frame(spark, texts).select("text", quality.gram_buckets(F.col("text")).alias("b")).collect()}
    every = Counter(b for _, t in texts if t for b in buckets[t])
    good = Counter(buckets[texts[0][1]])
    share = lambda b: (every[b] + 1) / (every.total() + quality.BUCKETS)
    ratio = lambda b: math.log((good[b] + quality.BUCKETS * share(b)) / (good.total() + quality.BUCKETS) / share(b))
    assert len(buckets["bad ## words"]) == 6 and len(set(buckets["Good words, good"])) == 7  # "good" stands there twice
    for r in quality.judge(frame(spark, texts), frame(spark, [(1, ""), (1, ""), (None, "")])).collect():
        text = {1: texts[0][1], 2: texts[1][1], None: "##"}.get(r.doc_id)
        if text:
            assert math.isclose(r.score, sum(map(ratio, buckets[text])) / len(buckets[text]), abs_tol=1e-12)


def test_junk_goes_and_clean_texts_stay(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(40)]
    clean = [(k, " ".join(draw.sample(words * 2, k=80)) + ".") for k in range(300)]
    junk = [(k, " ".join(w + draw.choice(["$$$", " |", "!!"]) for w in draw.choices(words, k=80))) for k in range(300, 340)]
    got = {r.doc_id: r.kept for r in quality.judge(frame(spark, clean + junk), frame(spark, clean[:100])).collect()}
    assert all(got[k] for k, _ in clean) and not any(got[k] for k, _ in junk)


def test_empty_tables(spark):
    assert quality.judge(frame(spark, []), frame(spark, [])).count() == 0
