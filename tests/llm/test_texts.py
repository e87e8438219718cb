"""Scores, languages, rules, mixing, leaks, pages and preferences on made-up rows."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockpulse.llm.adaptive_rules import judge, measure, quality_verdicts
from blockpulse.llm.benchmark_leaks import benchmark_leaks, common_words, drop_benchmark_leaks, shared_words
from blockpulse.llm.domain_loss import ModelPair, score_domain
from blockpulse.llm.language_profiles import document_languages, language_profiles, name_languages
from blockpulse.llm.mixing import mix_sources
from blockpulse.llm.page_text import inherit, main_text
from blockpulse.llm.preferences import format_preferences
from blockpulse.llm.quality_model import fit_quality, keep_good, quality_scores


def test_leaks_are_found_word_for_word_and_paraphrased(spark, odd_docs):
    item = "Which river runs through the old town near the stone mill? The answer is the quiet Lenna river."
    asked = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    loose = item.replace("old", "ancient").replace("near", "beside").upper()
    extra = spark.createDataFrame([(101, f"so it goes {item} and on", "k"), (102, loose, "k"), (103, "Which river runs fast", "k")], "doc_id long, text string, key string")
    docs = odd_docs.select("doc_id", "text", "key").union(extra)
    asked = asked.union(spark.createDataFrame([(4, "What river runs so FAST?"), (5, "runs fast river"), (6, "...")], asked.schema))
    docs = docs.union(spark.createDataFrame([(104, "(what river runs so fast) indeed", "k")], docs.schema))
    assert {(r.id, r.item_id) for r in benchmark_leaks(docs, asked).collect()} == {(101, 1), (102, 1), (104, 4)}
    assert [r.id for r in benchmark_leaks(docs, asked.where("item_id > 3")).collect()] == [104]
    assert drop_benchmark_leaks(docs, asked).count() == docs.count() - 2
    assert benchmark_leaks(docs, asked.limit(0)).count() == 0


def test_leaks_are_found_among_unknown_words(spark):
    item = "Which river runs through the old town near the stone mill? The answer is the quiet Lenna river."
    words = item.split()
    # Made-up paraphrase: every third word is one that no item holds.
    loose = " ".join(f"other{i}" if i % 3 == 1 else w for i, w in enumerate(words))
    fill = [(i, " ".join(words[(i * 7 + k) % len(words)] if k % 32 == 5 else f"w{(i * 31 + k * k) % 997}" for k in range(320))) for i in range(2000)]
    docs = spark.createDataFrame([*fill, (-1, f"{fill[0][1]} {loose} {fill[1][1]}")], "doc_id long, text string")
    assert [r.id for r in benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()] == [-1]


def test_common_words():
    assert common_words([1, 9, 2, 3, 9, 4], [1, 2, 3, 4]) == 4
    assert common_words([4, 3, 2, 1], [1, 2, 3, 4]) == 1
    assert common_words([], [1]) == 0


def test_shared_words_are_never_fewer_than_common_ones():
    draw = np.random.default_rng(3)
    number, item, slots = draw.integers(0, 9, 400), draw.integers(0, 8, 12), np.full(10, -1)
    low = draw.integers(0, 380, 50)
    high = low + draw.integers(0, 20, 50)
    shared = shared_words(number, low, high, item, slots)
    regions = [number[a:b].tolist() for a, b in zip(low, high)]
    assert shared.tolist() == [sum((Counter(r) & Counter(item.tolist())).values()) for r in regions]
    assert all(n >= common_words(r, item.tolist()) for n, r in zip(shared, regions))
    assert (slots == -1).all()


def test_quality_model_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    right = quality_scores(spark, tables).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert right.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_quality_model_on_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (11, 0), (None, 1), (4, None)], "doc_id long, quality int")
    model = fit_quality(odd_docs, labels)
    assert keep_good(odd_docs, model, least=0.0).count() == odd_docs.count()
    assert keep_good(odd_docs.limit(0), fit_quality(odd_docs, labels.limit(0))).columns == odd_docs.columns


def test_languages_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    named = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(odd_docs):
    named = name_languages(odd_docs, language_profiles(odd_docs)).collect()
    assert {r.doc_id: r.lang_pred for r in named if r.doc_id in (1, 6, 7, 8)} == {1: "xx", 6: "und", 7: "und", 8: "und"}
    assert {r.lang_pred for r in name_languages(odd_docs, {}).collect()} == {"und"}


def test_rules_reject_what_differs_from_its_group(spark):
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 501}x{k % 17}" for k in range(60)), "xx", "a") for i in range(300)]
    rows += [(900, "### *** $$$ " + rows[0][1].replace(" ", " %%% "), "xx", "a"), (901, None, None, None), (902, "one two three four five six seven eight " * 9, "xx", "a")]
    judged = {r.doc_id: r for r in judge(measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {900, 901, 902}
    assert judged[902].n_repeat_words == 72 and judged[902].base_failed and judged[901].n_words == 0


def test_mix_meets_targets(spark, odd_docs):
    rows = [(i, "w " * (1 + i % 50), s) for s, n in (("a", 4000), ("b", 300), (None, 600)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    total = sum(r["size"] for r in taken)
    assert sum(r.target for r in taken) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 100 and r.most <= 2 for r in taken)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(odd_docs.limit(0)).count() == 0


def test_domain_loss_prefers_the_target(spark, odd_docs):
    target = spark.createDataFrame([("the cat sat on the mat",)] * 20, "text string")
    background = spark.createDataFrame([("stocks fell on the news of rates",)] * 20 + [(None,)], "text string")
    models = ModelPair.train(target, background)
    docs = spark.createDataFrame([(1, "the cat sat"), (2, "stocks fell on"), (3, None)], "doc_id int, text string")
    one, two, none = (r.loss_difference for r in score_domain(docs, models).orderBy("doc_id").collect())
    assert one < 0 < two and none is None
    assert score_domain(odd_docs, ModelPair.train(target.limit(0), background)).where("loss_difference is not null").count() == 0


def test_domain_loss_counts_every_pair_of_a_large_corpus(spark):
    fill = [(i, " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(600))) for i in range(1000)]
    docs = spark.createDataFrame([*fill, (-1, "green tea"), (-2, "green tea"), (-3, "tea green"), (-4, None)], "doc_id int, text string").repartition(3)
    models = ModelPair.train(spark.createDataFrame([("green leaf tea",)], "text string"), docs)
    found = {r.doc_id: r for r in score_domain(docs, models).collect()}
    assert len(found) == 1004 and found[-4].loss_difference is None and found[5].n_words == 600
    # One other text among 600,000 words holds "green tea", none holds "tea green".
    assert found[-1].background_loss == found[-2].background_loss < found[-3].background_loss - 1
    apart = {r.doc_id: r for r in score_domain(docs.where("doc_id < 0"), models).collect()}
    assert apart[-1].background_loss < found[-1].background_loss and apart[-1].target_loss == pytest.approx(found[-1].target_loss, abs=0.5)


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><header>Site</header>
    <article><header><h1>Head&amp;line</h1></header><p>One <b>two</b><br>three<p>Short.</p><script>var a="</p>";</script><aside>Ad</aside>
    <div class="comments"><p>I agree</p></div></article><footer>&copy; us</footer>"""
    assert main_text(page) == "Head&line\n\nOne two three\n\nShort."
    plain = "<div>" + "the cat sat on the mat and it was at home with us " * 2 + "</div><div>Yes.</div><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul>"
    assert main_text(plain).endswith("with us\n\nYes.")
    assert main_text(None) == main_text("") == main_text("<!-- open") == ""
    assert inherit([None, True, None, None, False, None]) == [True, True, True, False, False, False]


def test_main_text_outside_article_tags():
    body = "the cat sat on the mat and it was at home with us " * 3
    code = "for (i = 0; i < n; i++) { total[i] = left[i] * right[i] + carry; }"
    cards = "".join(f"<article><h3><a href=/{i}>Another story {i}</a></h3></article>" for i in range(3))
    found = main_text(f"<div><p>{body}</p><pre>{code}</pre><p>{body}</p></div><section>{cards}</section>")
    assert found == f"{body.strip()}\n\n{code}\n\n{body.strip()}"
    other = "kissa istui matolla ja katseli ikkunasta ulos koko pitkän päivän " * 2
    assert main_text(f"<nav><a href=x>Koti</a></nav><div>{other}</div>") == other.strip()


def test_main_text_in_wrappers_named_after_furniture():
    body = ("the cat sat on the mat and it was at home with us " * 3).strip()
    note = "<div class=comments><p>I was there with my cat and it is all true, the mat was not on the floor</p></div>"
    assert main_text(f"<div class='content has-sidebar'><p>{body}</p><p>{body}</p>{note}</div>") == f"{body}\n\n{body}"
    assert main_text(f"<article class='post comments-open'><p>{body}</p>{note}</article>") == body
    assert main_text(f"<section class=alert><p>{body}</p></section>" * 3) == "\n\n".join([body] * 3)


def test_preferences(spark):
    turns = [(c, t, r, x) for c in (True, False) for t, r, x in ((0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Name?"))]
    turns += [(True, 3, "assistant", "Ann"), (False, 3, "assistant", "No"), (False, 4, "user", None), (True, 0, "user", "Hi")]
    rows = [("p", *t) for t in turns] + [(None, True, 0, "user", "x"), ("q", True, None, None, "lone")]
    made = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, "pair_id string, chosen boolean, turn int, role string, text string")).collect()}
    assert made["p"].prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nName?<|end|>\n"
    assert [tuple(s) for s in made["p"].chosen] == [("<|assistant|>\n", False), ("Ann<|end|>\n", True)]
    assert [s.text for s in made["p"].rejected if s.learn] == ["No<|end|>\n"]
    assert made["q"].prompt == "" and made["q"].rejected == []


BODY = "This is the text of the story, and it is long enough to be told from a menu by the words that it has in it."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<p title=don't>{BODY}</p><p>It's over, and that was all of it.</p>", f"{BODY}\n\nIt's over, and that was all of it."),
        (f'<p class="a" ">{BODY}</p>', BODY),
        (f'<p title="5 > 4">{BODY}</p>', BODY),
        (f"<p data-x='\"' title = \"it's\">{BODY}</p>", BODY),
        (f"<article><h1>Title</h1><p>{BODY}</p></article><div>Next</div>", f"Title\n\n{BODY}"),
        (f"<!DOCTYPE html><?xml version='1'?><p>{BODY}</p><p class=\"open", BODY),
        (f"<p>{BODY}</p>1 < 2 &amp; so on<!-- never closed <p>gone</p>", f"{BODY}\n\n1 < 2 & so on"),
    ],
)
def test_broken_pages(page, text):
    assert main_text(page) == text


def test_broken_pages_take_linear_time():
    for broken in ("<a ", "<a =\"", "<p a=\">\" ", "<a href='x", "<", "<!--", "<p a='\">"):
        begin = time.process_time()
        main_text(f"<p>{BODY}</p>" + broken * (1_000_000 // len(broken)))
        assert time.process_time() - begin < 4


def test_rules_adapt_smoothly_and_keep_other_columns(spark):
    # Made-up texts: most have no repeats; two pass the base rule but repeat far more than the rest.
    plain = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(60)]
    orders = (range(8), range(7, -1, -1), (0, 2, 4, 6, 1, 3, 5, 7))
    lines = "\n".join([*[f"line{k}" for order in orders for k in order], "and this is another line", "and so is this one"])
    passage = " ".join(f"p{k}" for k in range(15))
    words = f"{passage} {' '.join(f'q{k}' for k in range(73))} {passage}"
    rows = [(i, t) for i, t in enumerate([*plain, lines, words])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'xx' lang", "'a' source", "1 language", "2 n_words", "3 kept", "4 least_word_length")
    judged = {r.doc_id: r for r in judge(measure(docs)).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {60, 61}
    assert not judged[60].base_failed and not judged[61].base_failed
    assert judged[60].n_dup_lines == 16 and judged[60].n_lines == 26 and judged[61].n_repeat_words == 30
    assert judged[5].language == 1 and judged[5].n_words == 60 and judged[5].least_word_length == 4


def test_registered_counts_equal_brute_force(spark, sf0001):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
        held = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(held) - len(set(held)), len(repeated), failed

    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r[0]: tuple(r)[1:] for r in quality_verdicts(spark, sf0001).collect()}
    assert {i: row[:6] for i, row in got.items()} == {i: counts(t) for i, t in docs.items()}
    assert all(not row[6] for row in got.values() if row[5])
