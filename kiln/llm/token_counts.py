"""Token counts of texts under a unigram vocabulary.

The distinct words that a task meets go into a trie.  The forward pass of the
unigram model (the best segmentation of each prefix) runs once per trie node,
so words share the work for their common beginnings; a word's number of tokens
is kept where it ends.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kiln.llm.common import table

#: Nodes of a task's trie before it starts afresh.
NODES = 1_000_000
#: What a character outside the vocabulary costs beyond the rarest piece.
UNKNOWN_COST = 10.0


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece vocabulary's pieces.

    Its pieces stand in order of frequency, so the probabilities follow Zipf's
    law of ranks.
    """
    model = SentencePieceProcessor(model_file=path)
    skipped = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not any(f(i) for f in skipped)]
    total = math.log(sum(1 / k for k in range(1, len(pieces) + 1)))
    return {p: -math.log(k) - total for k, p in enumerate(pieces, 1)}


class TokenTrie(dict):
    """Number of tokens of each word seen, found in the trie at first sight."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_COST
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.next: dict[tuple[int, str], int] = {}
        # Best (score, minus number of tokens) of the text up to each node.
        self.best = [(0.0, 0)]

    def __missing__(self, word: str) -> int:
        text = "▁" + word
        path = [0]
        for end, letter in enumerate(text, 1):
            node = self.next.get((path[-1], letter))
            if node is None:
                node = self.next[path[-1], letter] = len(self.best)
                score, few = self.best[path[-1]]
                found = (score + self.unknown, few - 1)
                for start in range(max(0, end - self.longest), end):
                    own = self.scores.get(text[start:end])
                    if own is not None:
                        score, few = self.best[path[start]]
                        found = max(found, (score + own, few - 1))
                self.best.append(found)
            path.append(node)
        count = self[word] = -self.best[path[-1]][1]
        return count


def token_count(scores: Mapping[str, float], text: Column) -> Column:
    """Tokens of the most probable segmentation, word by word.

    Words are split at white space and start with the vocabulary's word mark.
    Characters in no piece are a token each.  Among equally probable
    segmentations the one with the fewest tokens counts.  Null and blank texts
    have no token.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = TokenTrie(scores)
        for batch in batches:
            totals = []
            for text in batch:
                if len(trie.best) > NODES:
                    trie.restart()
                totals.append(sum(map(trie.__getitem__, text.split())) if text else 0)
            yield pd.Series(totals, dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under the vocabulary in TOKENIZER_DIR."""
    scores = piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return table(spark, folder, "documents").select("doc_id", token_count(scores, F.col("text")).alias("n_tokens"))
