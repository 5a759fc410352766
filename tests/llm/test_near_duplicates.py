"""Shingle join, embedding links and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kiln.llm.common import WIDE_ROWS, Scratch, words_of
from kiln.llm.components import connected_components
from kiln.llm.embedding_links import linked_vectors
from kiln.llm.shingle_join import shingle_components


def components(nodes, links):
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return part


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(200, 200), (300, 299), (299, 300)]
    with Scratch(spark) as scratch:
        found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
        none = connected_components(spark.createDataFrame([], "a long, b long"), scratch).count()
    part = components({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in part.items() if n != 200}
    assert len(found) == len({r.node for r in found}) and none == 0


def shingles(text):
    words = words_of(text)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_shingle_components_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    docs = [(0, None), (1, ""), (2, " \n\t"), (3, "Two words"), (4, "two  WORDS"), (5, "É two words"), (6, "word " * 30_000)]
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 90, 400]))
        for _ in range(rng.choice([2, 12])):
            copy = [rng.choice(vocabulary) if rng.random() < group / 400 else w for w in base]
            docs.append((len(docs), " ".join(copy)))
    sets = {i: shingles(t) for i, t in docs}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    part = components(sets, links)
    # Columns named like those of the result or of inner steps stay out of the way.
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, component_id string, n int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(rows).collect()}
    assert found == {i: (len(s), part[i]) for i, s in sets.items()}
    assert len(links) > 50


def test_shingle_components_of_repeated_null_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = sorted(shingle_components(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.doc_id, r.n_shingles) for r in found] == [(1, 2), (1, 2), (2, 2), (None, 2)]
    assert {r.component_id for r in found if r.doc_id} == {1}
    assert shingle_components(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        shingle_components(spark.createDataFrame([], schema), percent=50)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(30):
        base = rng.normal(size=16)
        for _ in range(int(rng.integers(1, 9))):
            rows.append((len(rows), (base + rng.normal(size=16) * 0.22).tolist(), int(group % 3)))
    rows += [(len(rows) + k, rows[k][1], rows[k][2]) for k in range(10)]
    rows.append((len(rows), rows[0][1], rows[0][2] + 1))
    usable = len(rows)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(usable + k, v, 0) for k, v in enumerate(odd)] + [(usable + len(odd), rows[0][1], None)]
    links = []
    for a, x, p in rows[:usable]:
        for b, y, q in rows[:a]:
            if p == q and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links.append((a, b))
    part = components([r[0] for r in rows], links)
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    count = {i: sum(i in link for link in links) for i in part}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (count[i], c, c == i) for i, c in part.items()}
    assert len(links) > 40


def test_sets_reach_python_in_small_batches(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen, store = spark.conf.get(name), [], Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df: seen.append(int(spark.conf.get(name))) or store(self, df))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_components(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert seen and max(seen) <= WIDE_ROWS
    assert spark.conf.get(name) == before
