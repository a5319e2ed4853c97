"""Whitening, vector codes and web archives against plain versions on small tables."""

from __future__ import annotations

import hashlib
import math
import random
from base64 import b32encode
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from riskloom.llm import vector_codes, web_archives, whitening

VECTORS = "vec_id long, embedding array<double>, label string, key string, x long"
PAGES = "page_id long, url string, html string, payload_bytes string"


def vector_table(spark, vectors, labels=None):
    labels = labels or [None] * len(vectors)
    return spark.createDataFrame([(i, v, label, "k", 1) for i, (v, label) in enumerate(zip(vectors, labels))], VECTORS)


ODD = [None, [None, 1.0, 1.0, 1.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0]]


def test_whitened_vectors_match_their_definition(spark):
    rng = random.Random(4)
    # Dimensions of very different size around a mean far from zero, with copies of some rows.
    vectors = [[1e6 + 3000 * rng.gauss(0, 1), rng.gauss(5, 40), rng.gauss(-2, 1), rng.gauss(0, .2), 7.0] for _ in range(60)]
    vectors += vectors[:5] + [vectors[0]] * 30
    rows = whitening.whiten_vectors(vector_table(spark, vectors + ODD)).collect()
    x = [[math.floor(256 * c) for c in v] for v in vectors]
    fit = sorted(set(map(tuple, x)))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    assert len(rows) == 4 * len(vectors) and {r.n for r in rows} == {n} and {r.component for r in rows} == {1, 2, 3, 4}
    for r in rows:
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))
    covariance = np.array([[float(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in fit) / Fraction(n ** 3))
                            for j in range(5)] for i in range(5)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    explained = {r.component: r.explained for r in rows}
    assert [explained[i] for i in range(1, 5)] == pytest.approx(list(values[:4] / np.trace(covariance)), rel=1e-6)
    whitened = {(r.vec_id, r.component): r.whitened for r in rows}
    first = [next(i for i, v in enumerate(x) if tuple(v) == f) for f in fit]
    y = np.array([[whitened[i, k] for k in range(1, 5)] for i in first])
    assert np.abs(y.T @ y / n - np.eye(4)).max() < 1e-8 and max(r.identity_error for r in rows) < 1e-8
    # Whitened values are linear in the centred vectors, along eigenvectors of the covariance.
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums)] for v in fit])
    direction = centred.T @ y / n / np.sqrt(values[:4])
    assert np.abs((direction ** 2).sum(axis=0) - 1).max() < 1e-8
    assert np.abs(centred @ direction / np.sqrt(values[:4]) - y).max() < 1e-6


def test_whitening_finds_no_more_directions_than_there_are(spark):
    line = [[float(i), 2.0 * i, -3.0 * i] for i in range(9)]
    assert {r.component for r in whitening.whiten_vectors(vector_table(spark, line)).collect()} == {1}
    for alike in ([], ODD, [[1.0, 2.0]] * 3, [[]]):
        found = whitening.whiten_vectors(vector_table(spark, alike))
        assert found.columns[:3] == ["vec_id", "component", "n"] and found.count() == 0
    shorter = whitening.whiten_vectors(vector_table(spark, [[1.0], [1.0, 0.0], [4.0, 8.0]])).collect()
    assert len(shorter) == 3 and {r.n for r in shorter} == {2}


def test_deviations_beyond_a_long_are_null(spark):
    rows = whitening.whiten_vectors(vector_table(spark, [[1e9], [3e9], [1.0]])).collect()
    assert {r.deviation for r in rows} == {None} and max(r.identity_error for r in rows) < 1e-9


def plain_codes(vectors, parts, size, rounds):
    """The definition of the codes, one comparison at a time."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:size]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), i) for i, e in enumerate(books[p])) for p in range(parts)]
                for v in cut]

    for _ in range(rounds):
        members = defaultdict(list)
        for v, found in zip(cut, assign()):
            for p, (_, i) in enumerate(found):
                members[p, i].append(v[p])
        for (p, i), own in members.items():
            books[p][i] = [sum(column) // len(own) for column in zip(*own)]
    final = assign()
    return (["".join(f"{i:02x}" for _, i in found) for found in final], [sum(d for d, _ in found) for found in final],
            hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest())


@pytest.mark.parametrize("size, rounds", [(6, 4), (40, 7), (200, 4)])
def test_codes_match_plain_rounds(spark, size, rounds):
    rng = random.Random(size)
    # Few distinct values, so that distances tie and entries repeat.
    vectors = [[rng.randint(-9, 9) / 8 for _ in range(8)] for _ in range(120)] + [[0.5] * 8] * 40
    labels = [rng.choice(["a", "b", None]) for _ in vectors]
    rows = vector_codes.compress_vectors(vector_table(spark, vectors, labels), entries=size, rounds=rounds).collect()
    codes, errors, books = plain_codes([[math.floor(1024 * c) for c in v] for v in vectors], 4, size, rounds)
    by_label = Counter()
    for label, error in zip(labels, errors):
        by_label[label] += error
    assert sorted((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in rows) == [
        (i, codes[i], errors[i], by_label[labels[i]], books) for i in range(len(vectors))]


def test_reassigned_parts_equal_a_full_search():
    rng = np.random.default_rng(8)
    parts, entries = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (20, 3))
    for share in (0, .2, .7, 1):
        assigned, distance = vector_codes.nearest(parts, entries)
        moved = rng.random(20) < share
        after = np.where(moved[:, None], rng.integers(-4, 5, (20, 3)), entries)
        found = vector_codes.reassign(parts, after, moved, assigned, distance)
        assert all((a == b).all() for a, b in zip(found, vector_codes.nearest(parts, after)))


def test_codes_of_odd_vectors(spark):
    assert vector_codes.compress_vectors(vector_table(spark, [])).count() == 0
    assert vector_codes.compress_vectors(vector_table(spark, ODD)).count() == 0
    rows = vector_codes.compress_vectors(vector_table(spark, [*ODD, [], [1.0], [1.0, 0.0, 0.0], [1e5, -1e5, 0.0, 0.0, 1e5]])).collect()
    assert {r.vec_id: r.code for r in rows} == {4: "00000000", 5: "01000000", 6: "01000000", 7: "03000300"}
    assert {r.error for r in rows} == {0}


def digest(html):
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archive(spark, tmp_path, pages, **options):
    folder = str(tmp_path / "archives")
    web_archives.write_archives(spark.createDataFrame([(*page, "x") for page in pages], PAGES), folder, **options)
    return web_archives.read_archives(spark, folder)


def test_archives_store_each_payload_once(spark, tmp_path):
    nested = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nWARC/1.1\r\n"
    pages = [(5, "http://a.example/", "<p>Ünï</p>"), (3, "http://b.example/ x\r\ny", "<p>Ünï</p>"), (9, None, "<p>Ünï</p>"), (1, "u", None),
             (2, "u", ""), (4, "u", nested), (6, "u", nested + " "), (7, "u", "long " * 300_000), (8, "u", "\n")]
    rows = {r.page_id: r for r in archive(spark, tmp_path, pages, archive_bytes=100_000).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 1: ("response", None), 2: ("revisit", 1),
        4: ("response", None), 6: ("response", None), 7: ("response", None), 8: ("response", None)}
    for page_id, _, html in pages:
        row, payload = rows[page_id], (html or "").encode()
        assert (row.payload_digest, row.payload_bytes) == (digest(html), len(payload))
        assert (row.payload, row.intact) == ((bytearray(payload), True) if row.record_type == "response" else (None, None))
    assert rows[3].url == "http://b.example/%20x%20%20y" and rows[9].url is None


def test_small_payloads_are_stored_again(spark, tmp_path):
    rows = archive(spark, tmp_path, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], min_bytes=4).collect()
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: None, 3: None, 4: 3}


def test_archives_of_pages_without_or_with_repeated_ids(spark, tmp_path):
    rows = archive(spark, tmp_path, [(None, "u", "a"), (None, "u", "a"), (None, "u", "b"), (7, "u", "b"), (8, "u", "c"), (8, "u", "c")])
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows.collect())
    assert found == {(None, 1, "response", None): 2, (None, 1, "revisit", 7): 1, (7, 1, "response", None): 1, (8, 1, "response", None): 2}


def test_no_pages_give_no_records(spark, tmp_path):
    assert archive(spark, tmp_path, []).count() == 0
