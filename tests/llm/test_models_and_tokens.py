"""Language ID, the language model and token files."""

from __future__ import annotations

import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from kiln.llm.language import identify, train_languages
from kiln.llm.token_files import Encoder, TokenFile, TokenFileWriter, default_tokenizer, token_digests, write_token_files


def invented(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3]))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"xx": ["the", "ing", "er", "wh"], "yy": ["eau", "ou", "ç", "re"], "zz": ["ung", "sch", "ö", "er"]}
    rows = [(k, invented(rng, parts[lang], 30), lang) for k, lang in enumerate(rng.choices(list(parts), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 250"))
    more = [(1000, None, "xx"), (1001, "12 + 3!", "xx"), (1002, "", None)]
    found = docs.where("doc_id >= 250").union(spark.createDataFrame(more, docs.schema)).withColumn("p", identify(model, F.col("text"))).collect()
    assert all(r.p.lang == r.lang and r.p.accepted and 0 <= r.p.score <= 1 for r in found if r.doc_id < 1000)
    assert all((r.p.lang, r.p.score, r.p.accepted) == ("und", 0.0, False) for r in found if r.doc_id >= 1000)
    nothing = docs.select(identify(train_languages(docs.limit(0)), F.col("text")).alias("p")).select("p.*").distinct()
    assert [tuple(r) for r in nothing.collect()] == [("und", 0.0, False)]


def test_pieces_encode_like_whole_texts():
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts = ["one two", " lead", "trail ", "two  blanks", "it's 's a b c\n d", "a\n\nb c", "é ß 数 字", "x" * 5000 + " y", " ", "don 't <|endoftext|> x"]
    assert list(encoder.encode(texts * 200)) == encoder.whole(texts) * 200
    assert list(encoder.encode([None, ""])) == [b"", b""]


def test_new_words_are_encoded_as_few_texts(monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghé,.'\n7", k=rng.randint(1, 9))).strip() or "a" for _ in range(3000)]
    texts = [" ".join(words[k : k + 300]) for k in range(0, 3000, 300)]
    expected, given, whole = encoder.whole(texts), [], encoder.whole
    monkeypatch.setattr(encoder, "whole", lambda some: given.extend(some) or whole(some))
    assert list(encoder.encode(texts)) == expected
    assert len(given) < 50


def test_letters_are_encoded_once_for_all_signs_after_them(monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts = ["so " + " ".join(f"wonderfully{sign}" for sign in ("", ",", ".", "!?", ".\nSo", "'s", "\n\n7", "²3", "×,"))]
    expected, given, whole = encoder.whole(texts), [], encoder.whole
    monkeypatch.setattr(encoder, "whole", lambda some: given.extend(some) or whole(some))
    assert list(encoder.encode(texts)) == expected
    # Once alone and with the two signs that are no ASCII characters.
    assert "".join(given).count("wonderfully") == 3


def test_token_file_reads_one_document_and_notices_damage():
    out = io.BytesIO()
    writer = TokenFileWriter(out, 2)
    tokens = {7: np.arange(5000) % 70, 3: np.array([0]), 9: np.array([50_000, 0])}
    for k, ids in tokens.items():
        writer.add(k, ids)
    writer.close()
    file = TokenFile(io.BytesIO(out.getvalue()))
    assert all((file.document(k) == ids).all() for k, ids in tokens.items())
    data = bytearray(out.getvalue())
    data[int(file.starts[2]) + 8] ^= 255
    damaged = TokenFile(io.BytesIO(bytes(data)))
    assert len(damaged.document(3)) == 1
    with pytest.raises(Exception):
        damaged.document(9)


def test_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [(5, "five five"), (None, "none"), (2, None), (9, "nine"), (5, "five again"), (-1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    files = write_token_files(docs, f"file://{tmp_path}/tokens", default_tokenizer())
    found = token_digests(files).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, -1, 2, 5, 5, 9]
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:k]) for k in range(6)]
    assert [r.n_tokens for r in found[1:3]] == [1, 1]
    assert token_digests(write_token_files(docs.limit(0), f"file://{tmp_path}/none", default_tokenizer())).count() == 0
