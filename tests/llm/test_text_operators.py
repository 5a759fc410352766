"""Decontamination, mixing, line removal, token counts and reply examples."""

from __future__ import annotations

from functools import cache
from itertools import combinations

from pyspark.sql import functions as F

from kiln.llm.decontamination import masks_for, overlaps, without_overlaps
from kiln.llm.line_dedup import without_repeated_lines
from kiln.llm.mixing import mix_counts, mixed
from kiln.llm.reply_examples import reply_examples, turns_of, trainable
from kiln.llm.token_counts import TokenTrie, token_count

ITEM = "the quick brown fox jumps over one lazy dog while seven grey cats watch from a warm roof"


def test_overlaps_survive_replaced_words_and_spare_clean_texts(spark):
    words = ITEM.split()
    changed = [("zzz" if k in (4, 11) else w) for k, w in enumerate(words)]
    docs = [
        (1, f"before it {ITEM} after it"), (2, " ".join(["x"] * 50 + changed)), (3, " ".join(words[:5] + ["q"] * 40)),
        (4, None), (5, ""), (6, "say hello to all"), (7, "well say hello to all of them"),
    ]
    bench = [(10, ITEM), (11, ITEM), (12, None), (13, "to all"), (14, "say hello to all of")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("own"))
    bench = spark.createDataFrame(bench, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.n_equal) for r in overlaps(docs.drop("item_id"), bench).collect()}
    assert found == {(1, 10): (2, 18, 18), (2, 10): (50, 18, 16), (7, 14): (1, 5, 5)}
    assert sorted(r.doc_id for r in without_overlaps(docs, bench).collect()) == [3, 4, 5, 6]
    assert without_overlaps(docs, bench.limit(0)).count() == 7


def test_seeds_find_every_pattern_of_replaced_words(spark):
    for size in range(1, 21):
        seeds = [{k + at for k, c in enumerate(m) if c == "1"} for m in masks_for(size) for at in range(size - len(m) + 1)]
        for replaced in combinations(range(size), size // 5):
            assert any(seed.isdisjoint(replaced) for seed in seeds), (size, replaced)
    words = ITEM.split()
    bench = spark.createDataFrame([(n, " ".join(words[:n])) for n in (5, 7, 10)], "item_id long, text string")
    for n, replaced in ((5, [2]), (7, [3]), (10, [3, 6])):
        text = " ".join("zzz" if k in replaced else w for k, w in enumerate(words[:n]))
        docs = spark.createDataFrame([(1, f"before it {text} after it")], "doc_id long, text string")
        found = {(r.item_id, r.start_word, r.n_equal) for r in overlaps(docs, bench.where(f"item_id = {n}")).collect()}
        assert found == {(n, 2, n - len(replaced))}


def test_mix_follows_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"), F.lit(1).alias("size"),
    )
    rows = mix_counts(docs).collect()
    by = {s: [r for r in rows if r.source == s] for s in ("a", "b", None)}
    total = sum(r["size"] for r in rows)
    size = {s: sum(r["size"] for r in x) for s, x in by.items()}
    # "a" stops at twice its size; the rest is shared two to one.
    rest = 1.5 * total - 2 * size["a"]
    target = {"a": 2 * size["a"], "b": min(2 * size["b"], rest * 2 / 3)}
    target[None] = rest - target["b"]
    for s, x in by.items():
        assert {r.source_size for r in x} == {size[s]} and abs(x[0].target - target[s]) < 1e-6 * total
        assert abs(sum(r["size"] * r.copies for r in x) - target[s]) < 0.05 * size[s]
        assert all(r.copies <= 2 for r in x)
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in mix_counts(docs).collect())
    taken = {r.doc_id: r["count"] for r in mixed(docs).groupBy("doc_id").count().collect()}
    assert taken == {r.doc_id: r.copies for r in rows if r.copies}
    assert mixed(docs).columns == docs.columns and mix_counts(docs.limit(0)).count() == 0


def test_later_copies_of_three_lines_go(spark):
    docs = [
        (1, "a\nb\nc\nd"), (2, "x\n b\nc\n\nd\ne"), (3, "a\nb"), (4, None), (5, "s\n" * 6), (6, ""), (7, "a\nb\nc\nd"), (7, "a\nb\nc\nd"),
    ]
    rows = spark.createDataFrame([(*r, "own") for r in docs], "doc_id long, text string, n_lines string")
    found = [(r.doc_id, r.text, r.n_removed) for r in without_repeated_lines(rows).orderBy("doc_id").collect()]
    assert found == [
        (1, "a\nb\nc\nd", 0), (2, "x\n\ne", 3), (3, "a\nb", 0), (4, None, 0), (5, "s\ns\ns\n", 3), (6, "", 0), (7, "", 4), (7, "", 4),
    ]


def test_trie_counts_equal_whole_search(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -3.1, "aba": -5.0, "bab": -4.4}
    trie = TokenTrie(scores)

    def best(text):
        @cache
        def upto(end):
            if not end:
                return 0.0, 0
            ways = [(upto(end - 1)[0] + trie.unknown, upto(end - 1)[1] - 1)]
            ways += [(upto(k)[0] + scores[text[k:end]], upto(k)[1] - 1) for k in range(end) if text[k:end] in scores]
            return max(ways)

        return -upto(len(text))[1]

    words = ["a", "ab", "abab", "ababba", "bbab", "xab", "aXb", "babababab"]
    assert [trie[w] for w in words] == [best("▁" + w) for w in words]
    texts = [(" ".join(words),), (None,), ("  ",), ("",)]
    found = spark.createDataFrame(texts, "text string").select(token_count(scores, F.col("text")).alias("n")).collect()
    assert [r.n for r in found] == [sum(trie[w] for w in words), 0, 0, 0]


def test_reply_examples_read_back(spark):
    # Made-up turns, some full of the format's own marks.
    odd = "<|end|> \\<|turn|>\\\\ <\\|text|>\n"
    talk = [(1, 0, "user", "hi"), (1, 1, "assistant", odd), (1, 2, None, None), (1, 3, "assistant", "é"), (1, 4, "user", "bye"), (2, 0, "user", "x")]
    examples = reply_examples(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"))
    rows = examples.select(
        "conv_id", "last_turn", turns_of(F.col("text")).alias("turns"), trainable(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss")
    ).orderBy("conv_id", "last_turn").collect()
    assert [(r.conv_id, r.last_turn, r.loss) for r in rows] == [(1, 2, odd), (1, 4, "é"), (1, 5, ""), (2, 1, "")]
    for r in rows:
        own = [(x or "", t or "") for c, _, x, t in talk if c == r.conv_id][: r.last_turn]
        assert [(t.role, t.text) for t in r.turns] == own
