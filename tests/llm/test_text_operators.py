"""Learned and text-extracting operators: held-out accuracy and small literal cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from riskloom.llm import languages, page_text, token_lengths, toxicity


def read(spark, data_dir, table):
    return spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet")


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs = read(spark, data_dir, "documents")
    return languages.fit_languages(docs.where("doc_id % 4 != 2"))


def test_languages_of_held_out_documents(spark, data_dir, model):
    docs = read(spark, data_dir, "documents").where("doc_id % 4 = 2")
    found = languages.label_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98


def test_spans_of_mixed_text(spark, data_dir, model):
    texts = {r.lang: " ".join(r.text.split()[:60]) for r in read(spark, data_dir, "documents").where("n_chars > 900").collect()}
    mixed = f"{texts['en']} {texts['de']}"
    docs = spark.createDataFrame([(1, mixed, 0.0), (2, None, 0.0), (3, "12 %", 0.0), (4, "", 0.0), (5, "the " * 3000, 0.0)],
                                 "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    assert [s.lang for s in rows[1].spans] == ["en", "de"]
    assert abs(rows[1].spans[1].start - len(texts["en"])) < 20
    assert [(rows[i].lang_pred, rows[i].score, rows[i].spans) for i in (2, 3, 4)] == [("und", 0.0, [])] * 3
    assert rows[5].lang_pred == "en" and rows[5].score == 1.0


def test_texts_in_no_learned_language_go(spark, data_dir):
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    rng = random.Random(2)
    odd = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", "Привет",
           "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=400)), "12 %", None]  # the third is made-up noise
    more = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(odd)], docs.schema)
    kept = {r.doc_id for r in languages.drop_unreadable(docs.unionByName(more)).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where("text rlike '[a-zA-Z]'").select("doc_id").collect()}


def test_path_equals_word_by_word_search():
    rng = np.random.default_rng(3)
    first = np.array([0, 1, 700])
    scores = rng.normal(size=(1300, 3)).astype(np.float32)
    prior = np.log(np.array([0.5, 0.3, 0.2]))
    got = languages.cheapest_path(scores, first, prior, 1.5)
    for begin, end in ((0, 1), (1, 700), (700, 1300)):
        best, back = prior + scores[begin], []
        for row in scores[begin + 1:end]:
            ways = best[:, None] - 1.5 * (1 - np.eye(3))
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        path = [int(best.argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        value = lambda p: prior[p[0]] + scores[np.arange(begin, end), p].sum() - 1.5 * np.count_nonzero(np.diff(p))
        assert value(got[begin:end]) == pytest.approx(value(np.array(path[::-1])), abs=1e-2)


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert languages.label_languages(docs, languages.fit_languages(docs)).first().lang_pred == "und"


def test_toxic_words_are_learned(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randint(20, 80))
        if i % 5 == 0:  # made-up insults, some of them only in pairs
            text[7:9] = rng.choice([["vilegrub", "x"], ["rotten", "melon"]])
        rows.append((i, " ".join(text), int(i % 5 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    odd = spark.createDataFrame([(2000, None, 0, "x"), (2001, "", 0, "x"), (2002, "melon " * 40000, 0, "x")], docs.schema)
    weights = toxicity.fit_toxicity(docs.where("doc_id % 3 != 1"), docs.select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs.unionByName(odd), weights).collect()}
    held_out = [i for i in range(1200) if i % 3 == 1]
    assert np.mean([scored[i].predicted == (i % 5 == 0) for i in held_out]) > 0.97
    assert scored[2000].score == scored[2001].score < 0.5 and 0 <= scored[2002].score <= 1


def test_only_training_runs_in_one_task(spark):
    docs = spark.createDataFrame([(i, "some text", i % 2) for i in range(8)], "doc_id long, text string, toxic int")
    plan = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("Coalesce 1"):]
    assert "Join" not in single and "MapInPandas" not in single


def test_no_labels_to_learn(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).first().score == 0.5


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><header><h1>Head&amp;line</h1></header><p>First  <b>para
graph, with text; and more of it.<p>Second &lt;one&gt;<br>goes on, and on.</p>
<aside>Related stories.</aside><form><p>Mail me.</p></form><script>var t="</p>";</script>
<ul><li>An item<li>Another</ul></article>
<section id="comments"><p>I disagree, as a reader, with every word of this long article.</p></section>
<footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Head&line\nFirst para graph, with text; and more of it.\nSecond <one> goes on, and on.\nAn item\nAnother"),
    ("<div><div class='ad'>Buy.</div><p>Some text, long enough.</div>", "Some text, long enough."),
    ("plain &#8364; text", "plain € text"),
    ("<p>cut off <a href=\"x", "cut off"),
    ("", ""), (None, ""), ("<!-- only", ""), ("<nav>Menu</nav>", ""),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize("tag", ["div", "article"])
def test_short_parts_of_an_article_stay(tag):
    long = "A sentence of the recipe, with its marks; " * 8 + "done."
    page = f"""<body><div><a href="/">Home</a> <a href="/new">New recipes</a></div><{tag}>
<div><h1><a href="#">Bread</a></h1></div><div><p>{long}</p><p>{long}</p><ul><li><a href="/oven">Ovens</a></ul></div>
<section><ul><li>Flour, 200 g<li>Salt</ul></section><table><tr><th>Step<th>Time<tr><td>Bake<td>1 h</table>
<div>Enjoy!</div></{tag}><div><ul><li><a href="/a">Cakes</a><li><a href="/b">Pies</a></ul></div></body>"""
    assert page_text.main_text(page).split("\n") == [
        "Bread", long, long, "Ovens", "Flour, 200 g", "Salt", "Step", "Time", "Bake", "1 h", "Enjoy!"]


@pytest.mark.parametrize("html, text", [
    ("<div class='layout with-sidebar'><article><p>The text.</article><div class='sidebar'>Other.</div></div>", "The text."),
    ("<div class='no-sidebar'><p>The text.</div>", "The text."),
    ("<div id='widget'><article><p>The text.</article></div><p>Short.", "The text."),
    ("<div class='social'><p>The text, the most of it.</p><div class='share'>Share.</div></div><p>Short.",
     "The text, the most of it.\nShort."),
    ("<p>The text.<div id='comments'><p>A comment that is longer than the text.</div>", "The text."),
    ("<p>One.<svg viewBox='0 0 1 1'/><p>Two.<svg class=\"a>b\" /><p>Three.<svg><text>4</text></svg>", "One.\nTwo.\nThree."),
])
def test_names_and_drawings_do_not_hide_the_article(html, text):
    assert page_text.main_text(html) == text


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", PAGE, "x"), (2, "u", PAGE, "x")],
                                  "page_id long, url string, html string, text string")
    rows = sorted(page_text.extract_texts(pages).collect(), key=lambda r: r.page_id)
    assert (rows[0].text, rows[0].n_chars) == ("", 0)
    assert rows[1] == rows[2] and rows[1].n_chars == len(rows[1].text)


needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files here")


@needs_vocabulary
def test_long_white_space_counts_like_short():
    ranks = token_lengths.read_vocabulary()
    whole, _ = token_lengths.encodings(ranks)
    for text in ("a" + " " * 6000 + "b", "a" + "\n \t" * 2000, " " * 5001, "x" + " " * 5000 + "\ny " + "\n" * 5000 + "z"):
        assert token_lengths.count_tokens(text, ranks) == len(whole.encode_ordinary(text))
    assert token_lengths.count_tokens("\n \t" * 1_000_000 + "x", ranks) > 0


@needs_vocabulary
def test_context_limits(spark):
    ranks = token_lengths.read_vocabulary()
    texts = [None, "", "one", "one two", "one two", "word " * 1500, "word " * 5000]
    docs = spark.createDataFrame([(t, "a", 1) for t in texts] + [("one two three", None, 1)], "text string, source string, n_docs int")
    lengths = sorted(token_lengths.count_tokens(t, ranks) if t else 0 for t in texts)
    rows = {r.n_tokens: r for r in token_lengths.token_counts(docs, ranks).where("group = 'a'").collect()}
    assert sorted(rows) == sorted(set(lengths))
    for limit, r in rows.items():
        assert r.n_docs == lengths.count(limit)
        assert r.docs_over == sum(n > limit for n in lengths)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.tokens_total == sum(lengths)
        assert r.share_fitting == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_chapters_named_like_furniture_stay():
    prose = "The committee met again in spring, and it heard the same witnesses; none of them had changed their account. " * 3
    chapters = (f'<h2 id="related-work">Related work</h2><p>{prose}1</p><h2 id="navigation">Navigation</h2><p class="notice-period">{prose}2</p>'
                f'<section id="social-history"><h2>Social history</h2><p>{prose}3</p></section>')
    furniture = ('<div class="related-posts"><p>More news</p><p>Last week</p></div><p class="advert">Buy now, pay later.</p>'
                 '<div id="sidebar">Archive</div><div class="comment-list"><p>' + prose + 'reader</p></div>')
    for depth in (0, 5, 45, 200):
        html = "<div>" * depth + f"<article><p>{prose}0</p>{chapters}{furniture}</article><ul><li>Teaser one</li></ul>" + "</div>" * depth
        lines = page_text.main_text(f"<body><h1>Site</h1>{html}</body>").split("\n")
        assert [line[-1] for line in lines if line.startswith("The committee")] == list("0123")
        assert [line for line in lines if not line.startswith("The committee")] == ["Related work", "Navigation", "Social history"]
