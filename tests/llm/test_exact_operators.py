"""Operators with exact results against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import benchmark_leaks, exact_copies, mixing, near_copies, repeated_passages, url_rules

DOCS = "doc_id long, text string, keep_id string, size string"


def table(spark, texts):
    """A documents table; its extra columns are named like columns of results."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(n))


def test_exact_copies_ignore_white_space(spark):
    long_text = "One sentence. " * 900
    docs = table(spark, ["a b", "ab", " a\tb ", None, "", "A b", long_text, long_text.replace(" ", "\n\n"), long_text + "x"])
    rows = {r.doc_id: r for r in exact_copies.group_copies(docs).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(9)] == [
        (2, 3, False), (2, 3, False), (2, 3, True), (3, 2, True), (3, 2, False), (5, 1, True),
        (7, 2, False), (7, 2, True), (8, 1, True)]
    assert rows[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 5, 7, 8}


def test_exact_copies_tell_contents_with_one_identifier_apart(spark):
    docs = table(spark, ["abc", "abd", "a bc"])
    rows = exact_copies.group_copies(docs, identifier=lambda chunk: F.length(chunk).cast("long")).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 2, 1: 1, 2: 2}


def test_exact_copies_without_doc_id(spark):
    rows = [(None, "a b"), (4, "a b"), (3, "ab "), (2, "ab"), (None, "c"), (None, "c  "), (5, "c"), (None, "d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.group_copies(docs).collect()}
    assert got == {(None, 3, 4, False), (4, 3, 4, False), (3, 3, 4, True), (2, 3, 4, False), (None, None, 3, True),
                   (5, None, 3, False), (None, None, 1, True)}
    kept = sorted(map(tuple, exact_copies.drop_copies(docs).collect()), key=repr)
    assert kept == sorted([(3, "ab "), (None, "c  "), (None, "d"), (None, None)], key=repr)


def word_sets(texts, n):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return sets


@pytest.mark.parametrize("words_each, percent", [(4, 85), (5, 80)])
def test_near_copies_equal_all_pairs(spark, words_each, percent):
    rng = random.Random(5)
    texts = [None, "", " ", "one two", "One Two", "one two three", "a a a a a", "a a a a a a"]
    for n in (9, 14, 40, 150, 600):
        words = prose(rng, n).split()
        texts.append(" ".join(words))
        for edits in (1, 1, 2, 4, 9, 9, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(n)] = "other"
            texts.append(" ".join(copy[rng.randint(0, 2):]))
    base = prose(rng, 160).split()
    for k in range(70):  # a crowded group, in which many copies of a copy are not similar to the hub
        copy = list(base)
        for place in rng.sample(range(160), rng.randint(1, 7)):
            copy[place] = rng.choice(["other", f"new{k}"])
        base = copy if k in (20, 40) else base
        texts.append(" ".join(copy))
    few = prose(rng, 11).split()
    texts += [" ".join(few[:n]) for n in (7, 8, 9, 10, 11)]
    sets = word_sets(texts, words_each)
    part = list(range(len(texts)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.group_near_copies(table(spark, texts), words_each, percent).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_near_copies_store_less_than_the_texts(spark, monkeypatch):
    written = []

    def write(df, label, real=near_copies.materialize):
        written.append(real(df, label))
        return written[-1]

    monkeypatch.setattr(near_copies, "materialize", write)
    monkeypatch.setattr(near_copies, "PACKED", 5000)
    rng = random.Random(11)
    texts = [prose(rng, 300) for _ in range(400)]
    texts += [text + " more" for text in texts[:3]]
    got = {r.doc_id: r.component_id for r in near_copies.group_near_copies(table(spark, texts), 5, 80).collect()}
    assert got == {i: i % 400 for i in range(403)}
    stored = sum(os.path.getsize(urlparse(file).path) for df in written for file in df.inputFiles())
    assert 0 < stored < sum(map(len, texts)) / 2


def test_training_mix_drops_copies_with_added_words(spark):
    words = prose(random.Random(7), 600).split()
    docs = table(spark, [" ".join(words[:500]), " ".join(words), " ".join(words[100:300])])
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_repeated_passages_equal_all_strings(spark):
    rng = random.Random(6)
    shared = prose(rng, 120)
    texts = [None, "", "é" * 150, "ab" * 99 + "a", "ab" * 100, shared, shared + "!", f"{prose(rng, 60)} {shared[30:229]}",
             f"{prose(rng, 60)} {shared[30:230]} {prose(rng, 60)} {shared[100:420]}x", prose(rng, 300)]
    texts.append(shared[:250] + "?" + shared[251:])
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + 200] for text in data for i in range(len(text) - 199))
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"x" * 200
        kept = bytes(byte for byte, drop in zip(text, gone) if not drop)
        n_spans = len(re.findall(b"x+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), len(text) - len(kept), n_spans), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest() and bytes(got[i].kept) == kept


def best_similarity(doc, item):
    """Over all windows of the item's size, in shingles of five words; a shorter item is one shingle."""
    words = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    length = min(5, max(1, len(words(item))))
    grams = lambda text: [tuple(w) for w in zip(*(words(text)[k:] for k in range(length)))]
    doc, item = grams(doc), grams(item)
    best = 0.0
    for start in range(max(1, len(doc) - len(item) + 1)):
        window = doc[start:start + len(item)]
        common = (Counter(window) & Counter(item)).total()
        if common:
            best = max(best, common / (len(window) + len(item) - common))
    return best


def test_benchmark_leaks_equal_all_windows(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (30, 30, 45, 60)] + ["the same four words", None, "", "to be or not to be or not to be or not"]
    texts = [None, "", "the same four words", items[0].upper(), prose(rng, 500)]
    for item in (items[0], items[2], items[3]):
        words = item.split()
        for edits in (0, 1, 2, 4):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(3)] = "other"
            texts.append(f"{prose(rng, 70)} {' '.join(copy)}, {prose(rng, 30)}")
        texts += [" ".join(words[:-3]), f"{prose(rng, 20)} {' '.join(words[:-4])}", ", ".join(words[len(words) // 2:])]
    texts.append("to be or not to be or not to be or not to be")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9)
           for r in benchmark_leaks.find_leaks(table(spark, texts), benchmark).collect()}
    want = {(d, i): round(best, 9) for d, text in enumerate(texts) for i, item in enumerate(items)
            if (best := best_similarity(text, item)) >= 0.8}
    assert got == want and len(want) > 10


def test_short_benchmark_items_match_word_for_word(spark):
    items = ["Yes", "new york city", "the same four words", "same four", "one two three four five", "!", None, "new york city"]
    texts = ["Say yes, yes", "In New York: city life", "new york", "not the same four words", "yesterday", "same", None, "",
             "one two three four five"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, benchmark_leaks.find_leaks(docs, benchmark).collect())) == [
        (0, 0, 1.0, 1), (1, 1, 1.0, 1), (1, 7, 1.0, 1), (3, 2, 1.0, 1), (3, 3, 1.0, 2), (8, 4, 1.0, 0)]
    assert sorted(r.doc_id for r in benchmark_leaks.drop_leaks(docs, benchmark).collect()) == list(range(8))


def test_mix_comes_near_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("w" * rng.randint(0, 60)), ["a", "b", "c", None, ""][min(4, rng.randrange(9))], 1) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "only null", 1)], "doc_id long, text string, source string, taken int")
    mixed = mixing.mix_sources(docs)
    got = {r.doc_id: r for r in mixed.collect()}
    size = {i: len((text or "").split()) for i, text, _, _ in [*rows, (3000, None, None, 1)]}
    assert {i: r.size for i, r in got.items()} == size
    assert all(0 <= r.taken <= 2 * r.size for r in got.values())
    sources = {}
    for i, _, source, _ in rows:
        total = sources.setdefault(source, [0, 0, got[i].target, got[i].source_size])
        total[0] += size[i]
        total[1] += got[i].taken
    for held, taken, target, source_size in sources.values():
        assert held == source_size and target <= 2 * held + 1e-6 and abs(taken - target) <= 60
    assert sum(s[2] for s in sources.values()) == pytest.approx(1.5 * sum(size.values()))
    assert {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(7)).collect()} == {i: r.taken for i, r in got.items()}


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.com/en/": ("", "", None, "allow"),
        "http://WWW.Example.com/en/1?q#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com/EN/?x": ("a.com", "/EN/", "com/", "allow"),
        "http://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.net/fr": ("a.net", "/fr", None, "allow"),
        "ftp://free-bets.org#t": ("free-bets.org", "", None, "block"),
        "http://carefree-betsy.org/": ("carefree-betsy.org", "/", None, "allow"),
        "http://free-bets.com/a\nb": ("free-bets.com", "/a\nb", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*cases, None])], "page_id long, url string, rule string")
    rows = sorted(url_rules.judge_urls(pages).collect())
    assert [tuple(r)[1:] for r in rows] == [*cases.values(), cases[None]]


def test_thousands_of_url_rules_equal_trying_each(spark):
    rng = random.Random(3)
    names = [a + b for a in "abcdef" for b in "xyz"]

    def path(n):
        return "/" + "".join(f"{rng.choice(names)}/" for _ in range(n))

    rules = {url_rules.site_rule(rng.choice(["allow", "block"]), rng.choice(["", f"{rng.choice(names)}."]) + rng.choice(names), path(rng.randrange(3)))
             for _ in range(3000)}
    rules = list({rule.rule: rule for rule in sorted(rules, key=str)}.values())
    anywhere = url_rules.UrlRule("digits", "block", "[0-9]{3}", (), False, 0)
    urls = [f"http://{rng.choice(names)}.{rng.choice(names)}{path(rng.randrange(4))}{rng.choice(['', '123', 'a'])}" for _ in range(400)]
    urls.append("http://nowhere/1234")

    def judge(url):
        place = url.removeprefix("http://")
        fitting = [r for r in [*rules, anywhere] if re.search(r.pattern, place)]
        best = max(fitting, key=lambda r: (r.rank, r.rule), default=None)
        return (best.rule if best and best.listed else None, best.verdict if best else "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, [*rules, anywhere])).collect()}
    assert len(rules) > 1500
    assert got == {i: judge(url) for i, url in enumerate(urls)}


def test_empty_inputs_of_rules_and_leaks(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
    assert [tuple(r) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, [])).collect()] == [(1, "a.com", "/", None, "allow")]
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert benchmark_leaks.find_leaks(docs.limit(0), items).count() == benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [
    exact_copies.group_copies, near_copies.group_near_copies, repeated_passages.remove_repeats, mixing.mix_sources,
    exact_copies.drop_copies, near_copies.drop_near_copies, mixing.add_copies])
def test_empty_tables(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert operator(docs).collect() == []
