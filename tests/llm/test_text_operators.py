"""Text operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradelens.llm import conversations, decontamination, language, lines, lm, mixing, privacy, similar, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, lang="en", source="web"):
    return spark.createDataFrame([(k, t, lang, source, len(t or "")) for k, t in texts], DOCS)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_groups_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    near = lambda *at: " ".join("x%d" % i if i in at else w for i, w in enumerate(base))
    texts = [(1, near()), (2, near(3)), (3, near(59)), (4, near(3, 30)), (5, near(5, 20, 35, 50)), (6, None), (7, " \n"), (8, "one two"),
             (9, "ONE two"), (9, "ONE two"), (None, near()), (10, "one  two three"), (11, "é ü ñ " * 3000), (12, "é ü ñ " * 2999)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(frame(spark, texts)).collect()}
    sets = {k: shingles(t) for k, t in texts if k is not None}
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {k: v for k, v in got.items() if k is not None} == {k: (len(s), label[k]) for k, s in sets.items()}
    assert similar.similar_groups(frame(spark, texts)).count() == len(texts)
    assert similar.keep_one_of_each(frame(spark, texts[:4])).count() == 1


def test_repeated_lines_leave_every_document(spark):
    texts = [(k, f"own {k}\n  Read MORE \n\nend") for k in range(10)] + [(10, None), (11, ""), (12, "read more"), (13, "É\nown 1")]
    out = {r.doc_id: r for r in lines.without_repeated_lines(frame(spark, texts)).collect()}
    assert out[3].text == "own 3\n" and out[3].n_chars == 6
    assert out[10].text == "" and out[11].text == "" and out[12].text == "" and out[13].text == "É\nown 1"


def test_line_runs_compact_and_count_over_batches(spark):
    runs = lines.LineRuns(least=4)
    for k in range(7):
        runs.add(lines.hashed_lines(frame(spark, [(k, f"same\nsame\nonly {k}")])))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert runs.repeated().count() == 1


def test_templates_find_changed_questions(spark):
    item = "A train leaves Boston with 12 cars and drives 300 km before it meets another train from the far north"
    other = item.replace("12", "17").replace("300", "450").replace("Boston", "Denver")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    docs = frame(spark, [(1, "Well then. " + item), (2, other), (3, "nothing of the kind in this one at all, it is clean"), (4, None), (None, item)])
    found = {r.doc_id: r.changed for r in decontamination.find_questions(docs, bench).collect()}
    assert found == {1: False, 2: True, None: False}
    assert [r.doc_id for r in decontamination.without_questions(docs, bench).orderBy("doc_id").collect()] == [3, 4]


def test_questions_are_found_beside_changed_versions_and_lone_marks(spark):
    # A made-up question whose values repeat.
    item = "A shop sells 12 pens and 30 books on Monday and then 12 pens and 30 books again before it closes for good"
    other = item.replace("12", "17").replace("30", "45")
    mixed = item.replace("12", "17", 1).replace("30", "45", 1)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = frame(spark, [(1, f"{item} {other}"), (2, f"# Sales | today * {item}"), (3, mixed), (4, f"{other} & {item.replace('and then', 'and only then')}")])
    found = {r.doc_id: (r.coverage, r.changed) for r in decontamination.find_questions(docs, bench).collect()}
    assert found.keys() == {1, 2, 4} and found[1] == found[2] == (1.0, False)


def test_short_questions_are_found_whatever_stands_around_them(spark):
    bench = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "What is 2 + 2 ?"), (3, "***"), (4, "The Beatles")], "item_id long, text string")
    docs = frame(spark, [(1, "Quiz: Who wrote Hamlet? Nobody knows."), (2, "Who wrote Faust?"), (3, "So * What is 2 + 2 ?"), (4, "What is 3 + 3?"), (5, "***"), (6, "Who"),
                         (7, '"Who wrote Hamlet?" he said'), (8, "so WHO WROTE HAMLET"), (9, "We know who wrote Faust. It was long ago."), (10, "It was the Romans"), (11, "i like the beatles")])
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_questions(docs, bench).collect()}
    assert found == {(1, 1): False, (2, 1): True, (3, 2): False, (4, 2): True, (7, 1): False, (8, 1): False, (11, 4): False}


def test_mixing_reaches_target_rates(spark):
    rows = [(k, f"t{k}", "en", "big" if k % 4 else None, 1) for k in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.replicate(docs, mixing.target_rates(docs, weights))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 2000) < 200 and abs(counts[None] - 2000) < 250
    assert mixed.exceptAll(mixing.replicate(docs, mixing.target_rates(docs, weights))).count() == 0
    one = spark.createDataFrame([("big", 500.0)], "source string, rate double")
    spread = mixing.replicate(docs.where("source is not null"), one).groupBy("doc_id").count().agg(F.avg("count"), F.var_samp("count")).first()
    assert abs(spread[0] - 500) < 3 and abs(spread[1] - 500) < 60


def test_replies_are_ordered_without_quotes(spark):
    # A made-up exchange of messages.
    rows = [(1, 9, "user", "Hello there"), (1, 4, "assistant", "> hello  THERE\nHi"), (1, 7, "user", "> > Hello there\n> Hi\nThanks"),
            (1, 5, "user", "> never sent\nWhat?"), (2, 1, "user", None), (2, 2, "user", "> b\na"), (2, 3, "user", "> a\nb"), (None, None, "user", "x")]
    rows.append(rows[0])
    got = conversations.reply_order(spark.createDataFrame(rows, "conv_id long, message_id long, role string, text string")).collect()
    assert [(r.message_id, r.depth, r.text) for r in got if r.conv_id == 1] == [(5, 0, "What?"), (9, 0, "Hello there"), (4, 1, "Hi"), (7, 2, "Thanks")]
    assert len(got) == 8 and {r.depth for r in got if r.conv_id == 2} == {0}


def test_quotes_of_parts_find_their_message(spark):
    # Made-up messages: 3 quotes one line of 2, 4 quotes two lines of 2 with answers between, 5 mostly quotes 4.
    rows = [(1, "Shall we meet?\nThanks"), (2, "> Shall we meet?\n> Thanks\nYes.\nOn Monday\nThanks"), (3, "> on  monday\nMonday is fine"),
            (4, "> Yes.\nGood!\n> On Monday\nNo, Tuesday.\nBring cake"), (5, "> Thanks\n> No, Tuesday.\n> Bring cake\nFine"), (6, "> Bring\nPart of a line")]
    table = spark.createDataFrame([(1, k, "user", t) for k, t in rows], "conv_id long, message_id long, role string, text string")
    got = {r.message_id: (r.reply_to, r.depth) for r in conversations.reply_order(table).collect()}
    assert got == {1: (None, 0), 2: (1, 1), 3: (2, 2), 4: (2, 2), 5: (4, 3), 6: (None, 0)}


def test_likelihood_matches_counts(spark):
    texts = [(1, "a b a"), (2, "A c\tb"), (3, None), (4, "")]
    train = frame(spark, texts).select("doc_id", "text")
    got = {r.doc_id: r for r in lm.score_texts(frame(spark, [*texts, (5, "a z")]).select("doc_id", "text"), train).collect()}
    counts = Counter("a b a . a c b . . .".split())
    base = lambda words: sum(math.log10((counts[w] + 0.5) / (10 + 0.5 * 5)) for w in words)
    assert got[5].n_tokens == 3 and got[5].n_known == 2 and got[5].train_tokens == 10
    assert got[5].base_score == pytest.approx(base("az.")) and got[3].base_score == pytest.approx(base("."))
    assert all(r.score < 0 for r in got.values())


def test_likelihood_learns_word_order_from_every_text(spark):
    # Made-up texts in which each word decides the next one.
    text = lambda k: " ".join(f"w{(k + 7 * i) % 40}" for i in range(12))
    score = lambda n: lm.score_texts(frame(spark, [(k, text(k)) for k in range(40)]).select("doc_id", "text"),
                                     spark.range(n).select(F.col("id").alias("doc_id"), F.udf(text)("id").alias("text"))).agg(F.avg("score")).first()[0]
    assert score(30000) > score(3000) + 2


def test_personal_data_and_disclosing_terms(spark):
    # Invented addresses and numbers.
    value = "é a.b@c.de, 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111, +49 (30) 1234-567 x@y @"
    assert [[value[a:b] for a, b in spans] for spans in privacy.entities(value)] == [
        ["a.b@c.de"], ["10.0.0.25"], ["4111 1111 1111 1111"], ["+49 (30) 1234-567"]]
    texts = [(k, f"then Zorblax {name} wrote to secret@host.org") for k, name in enumerate(["one", "two", "three", "four", "five"])]
    texts += [(k, f"plain text number {k}") for k in range(5, 60)] + [(60, None), (61, "Zorblax was here")]
    clean = {r.doc_id: r.text for r in privacy.sanitise(frame(spark, texts)).collect()}
    assert "secret" not in clean[0] and "Zorblax" not in clean[0] and "Zorblax" not in clean[61]
    assert clean[60] is None and clean[7] == "plain text number 7"


def disclosed(texts):
    """The terms that give an entity away, counted one by one in plain Python."""
    entities = lambda t: {t[a:b].lower() for spans in privacy.entities(t) for a, b in spans}
    letters = lambda t: set(re.findall(r"[^\W\d_]+", t.lower()))
    outside = lambda t: letters(re.sub("|".join(map(re.escape, sorted(entities(t)))), " ", t.lower())) if entities(t) else set()
    holds, found = Counter(e for t in texts for e in entities(t)), set()
    rare = {w for w, n in Counter(w for t in set(texts) for w in outside(t)).items() if n >= 3}
    rare = {w for w in rare if sum(w in outside(t) for t in texts) <= 2 * max(holds.values())}
    for e, n_entity in holds.items():
        for w in rare:
            both = [t for t in texts if e in entities(t) and w in outside(t)]
            if len(set(both)) >= 3:
                share, information = len(both) / sum(w in letters(t) for t in texts), math.log((len(texts) + 1) / n_entity)
                gained = math.log(share) + information
                if share >= 0.5 and gained >= 0.8 * information and gained * len(set(both)) >= math.log(len(rare) + 1):
                    found.add(w)
    return found


def test_terms_are_found_anywhere_in_the_texts_of_an_entity(spark):
    # Invented people and addresses; the names stand far from the address, and one has two letters.
    filler = "there was nothing else to report on that day and so the letter went on for a while " * 4
    texts = [f"Zorblax met Qy on day {k}. {filler} Write to secret@host.org or call 10.0.0.{k}" for k in "abcdef"]
    texts += [f"Qy and Zorblax number {w}" for w in ("one",)] + [f"plain {filler} text by {w}@mail.org" for w in "ghijklm"] + [f"{filler} {w}" for w in "nopqrstuvw" * 4]
    rows = frame(spark, list(enumerate(texts)))
    want = disclosed(texts)
    assert {"zorblax", "qy"} <= want and not {"there", "letter", "plain"} & want
    got = privacy.find_private(rows).collect()
    assert len(got) == len(texts)
    for r in got:
        words = [(m.start(), m.end()) for m in re.finditer(r"[^\W\d_]+", texts[r.doc_id]) if m[0].lower() in want]
        assert [(t.start, t.end) for t in r.terms or []] == words


def test_extra_columns_and_repeated_rows_pass_through_every_stage(spark):
    names = ["_row", "_places", "_source", "_parts", "_quantiles", "_name", "_count", "_order", "_guess", "_familiar", "_key", "_base", "_terms", "_sum", "_m",
             "lang_pred", "score", "n_lines", "n_dropped", "a.b"]
    rows = [(1, "the dog and the cat sat on the mat"), (1, "the dog and the cat sat on the mat"), (2, "one more text of the kind with a dog"), (None, "nobody knows this text at all"), (3, None)]
    docs = frame(spark, rows).select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    bench = spark.createDataFrame([(1, "is this in any text")], "item_id long, text string")
    stages = [language.keep_identified, lines.without_repeated_lines, similar.keep_one_of_each, lambda d: decontamination.without_questions(d, bench),
              mixing.mix_sources, privacy.sanitise, lambda d: lm.score_texts(d, d.select("doc_id", "text")), lambda d: toxicity.score(d, toxicity.learn(d.withColumn("toxic", F.lit(1))))]
    for stage in stages:
        out = stage(docs)
        replaced = {"score"} if "base_score" in out.columns or "predicted" in out.columns else set()
        assert set(docs.columns) - {"text"} <= set(out.columns)
        for r in out.collect():
            assert all(r[n] == f"own {n}" for n in names if n not in replaced)


def test_one_row_stays_of_each_group_of_copies(spark):
    rows = [(7, "the same text in every row")] * 3 + [(None, "the same text in every row")] * 2 + [(5, "The same text in every row"), (None, "other words"), (None, "other words"), (8, ""), (8, "")]
    kept = similar.keep_one_of_each(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "other words"), (5, "The same text in every row"), (8, "")]


def test_language_is_learned_and_und_without_letters(spark):
    rows = [(k, ["the cat and the dog " + "of that " * (k % 5 + 1), "der hund und die katze " + "nicht ein " * (k % 5 + 1)][k % 2], ["en", "de"][k % 2], None, 0) for k in range(40)]
    model = language.learn(spark.createDataFrame(rows, DOCS))
    odd = frame(spark, [(1, "that dog of the cat"), (2, "die katze und ein hund"), (3, None), (4, "123 !?"), (5, "")]).withColumn("score", F.lit("old"))
    assert [r.lang_pred for r in language.identify(odd, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]


def test_texts_in_no_taught_language_are_dropped(spark, mid_dir):
    # Made-up letter junk and two sentences in languages without labelled texts.
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    odd = [(-1, "qzxv jwkq pfgh vvbx zzqj kxwv hjqz " * 9, None), (-2, "Правительство объявило вчера, что новые меры вступят в силу.", None),
           (-3, "政府は昨日、新しい措置が来月から施行されると発表した。", None), (-4, "The government said yesterday that the new rules will start next month.", None)]
    kept = language.keep_identified(docs.union(spark.createDataFrame(odd, docs.schema)))
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-4]
    assert kept.count() > 0.99 * docs.count()


def test_toxicity_ignores_swapped_groups(spark):
    # Made-up labelled sentences in which one group is named more often in toxic ones.
    rows = [(k, f"the {'women' if k % 5 == 0 or k % 10 == 1 else 'men'} are {'kind people' if k % 5 else 'stupid idiots'} today", int(k % 5 == 0)) for k in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    docs = frame(spark, [(1, "the women are here"), (2, "the men are here"), (3, "stupid idiots"), (4, None), (5, "")])
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert abs(got[1].score - got[2].score) < 0.1 and got[1].predicted == 0 and got[3].predicted == 1 and got[4].score == got[5].score


def test_penalty_lowers_false_alarms_on_neutral_mentions(spark):
    # Made-up labelled sentences in German; toxic ones mostly name one group, neutral ones another.
    group = lambda k: "Frauen" if (k % 4 == 0) == (k % 10 != 1) else "Männer"
    rows = [(k, f"{group(k)} sind {['dumm', 'blöd', 'faul', 'mies'][k // 4 % 4] if k % 4 == 0 and k % 3 else 'hier'} um {k} Uhr", int(k % 4 == 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = frame(spark, [(k, f"{w} sind hier") for k, w in enumerate(["Frauen", "Männer", "Mädchen", "Jungen"])])
    alarms = lambda **how: toxicity.score(neutral, toxicity.learn(table, **how)).agg(F.sum("predicted"), F.max("score") - F.min("score")).first()
    plain, fair = alarms(penalty=0.0), alarms()
    assert fair[0] < plain[0] and fair[1] < plain[1]
    assert alarms(identity_terms=[])[0] == plain[0]


def test_empty_tables(spark):
    none = frame(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert similar.similar_groups(none).count() == 0
    assert lines.without_repeated_lines(none).count() == 0
    assert decontamination.find_questions(none, bench).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language.keep_identified(none).count() == 0
    assert privacy.find_private(none).count() == 0
    assert toxicity.score(none, toxicity.learn(none.withColumn("toxic", F.lit(1)))).count() == 0
    assert lm.score_texts(none.select("doc_id", "text"), none.select("doc_id", "text")).count() == 0
    assert conversations.reply_order(spark.createDataFrame([], "conv_id long, message_id long, role string, text string")).count() == 0
