"""Collocations and spelling variants against brute force; quality scores on held-out texts."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import phrases, quality, spelling

DOCS = "doc_id long, text string, lang string, word string, n int, score double"


def documents(spark, texts, lang="en"):
    """Rows with columns that the operators also use inside."""
    rows = [(i, t, lang[i % len(lang)] if isinstance(lang, list) else lang, "word", 1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def searched_phrases(rows, least, longest, top):
    """All rules on plain counters."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *words), a in found.items():
        inside = lambda more: any(list(more[i : i + len(words)]) == words for i in range(1, len(more) - len(words) + 1))
        if any(len(more) > len(words) + 1 and more[0] == lang and 100 * b >= 100 * a and inside(more) for more, b in found.items()):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), a, counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang], score))
    ranks, result = Counter(), []
    for lang, _, _, phrase, *rest in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), *rest))
    return result


@pytest.mark.parametrize("top, shard", [(2000, 1 << 21), (7, 50)])
def test_collocations_equal_a_full_count(spark, monkeypatch, top, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "PART_WORDS", 10 * shard)
    rng = np.random.default_rng(3)
    # Made-up words; runs of one word overlap themselves.
    texts = [" ".join(rng.choice(["Ab", "cd", "é", "x.", "y,", "\tz", "z"], rng.integers(0, 60))) for _ in range(60)]
    texts += [None, "", " . ", "Kilo lima mike. kilo lima mike\nKILO LIMA MIKE", "no no no no no no", "z" * 5000 + " ab cd", "a\x0bb a\x0bb a\x0bb"] * 2
    docs = documents(spark, texts, lang=["en", None, "de"])
    got = phrases.collocations(docs, least_count=3, top=top).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == searched_phrases([(r.lang, r.text) for r in docs.collect()], 3, 5, top)


def test_collocation_scores_pass_64_bits(spark):
    a, n, left, right = 4 * 10**12, 36 * 10**12, 4 * 10**12 + 7, 4 * 10**12 + 1
    row = spark.range(1).select(phrases.cut_score(*map(F.lit, (a, n, left, right))).alias("score")).first()
    assert row.score == 1000 * a * n // (left * right)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0
    assert phrases.collocations(documents(spark, [None, ""]), least_count=1).count() == 0


def one_edit(a, b):
    """Whether one code point was inserted, removed or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted([a, b], key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_all_comparisons(spark):
    words = ["".join(w) for w in product("abcé", repeat=4)] + ["aab", "aabbc", "ab" * 3000, "ab" * 2999 + "b", "receive", "recieve", "receve", "z"]
    rng = np.random.default_rng(1)
    counts = {w: int(10 ** rng.uniform(0, 4)) for w in words}
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in form.items()}
    assert set(got) == set(counts)
    for w, row in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (row.n_near, row.form, row.form_n, row.root) == (len(near[w]), form[w], counts.get(form[w]), root), w


def test_slips_are_made_at_known_places(spark):
    texts = ["Überall Straßen überall", None, "", "lettersonly9lettersonly short × ÷÷÷÷÷÷÷", "ABCDEFGH abcdefgh " * 400] * 9
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 3 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                expected[run] += 1
    got = spelling.altered_words(documents(spark, texts), "doc_id", "text", 7, altered=3)
    assert {r.word: r.n for r in got.collect()} == expected


def test_spelling_variants_of_nothing(spark):
    words = spelling.altered_words(documents(spark, [None, "", "short"]), "doc_id", "text", 7, 31)
    assert spelling.spelling_variants(words).count() == 0


def test_quality_is_learned_from_labels(spark):
    rng = np.random.default_rng(4)
    # Made-up prose, and the same with one word repeated over and over.
    prose = [" ".join(rng.choice(list("abcdefghij"), 3).tobytes().decode("utf-32-le") for _ in range(40)) for _ in range(300)]
    texts = [t if i % 4 else " ".join([t.split()[0]] * 40) for i, t in enumerate(prose)]
    docs = documents(spark, texts + [None, "", "!?" * 50_000])
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 9) for i in range(200)] + [(5, None, 1), (None, 1, 1), (10**6, 0, 1)], "doc_id long, quality int, text int")
    model = quality.train_quality(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()}
    assert all((got[i] >= 0.5) == (i % 4 > 0) for i in range(200, 300))
    assert got[300] == got[301] and all(0 <= s <= 1 for s in got.values())


def test_quality_without_both_labels_is_the_known_share(spark):
    docs = documents(spark, ["some text", None])
    for rows, share in [([], 0.5), ([(0, 1)] * 3, 0.8), ([(7, 0), (8, 1)], 0.5)]:
        model = quality.train_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        got = docs.select(quality.quality_score(model, F.col("text")).alias("s")).collect()
        assert [r.s for r in got] == pytest.approx([share, share])
    empty = documents(spark, [])
    assert empty.select(quality.quality_score(model, F.col("text"))).count() == 0
