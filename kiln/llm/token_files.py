"""Token ids in seekable zstandard files.

Every document is an independent frame.  A skippable frame with the documents'
ids follows, and last comes the seek table of the public zstandard seekable
format: compressed size, content size and checksum of each frame.  A reader
fetches the end of a file and then only the frames of the documents it wants.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm.common import CACHE_ENTRIES, Scratch, open_file, table

#: Magic numbers of skippable frames and of a seek table's last bytes.
IDS_MAGIC, SEEK_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(2**63)
#: Texts whose words are looked up together, and new words that are encoded as one text.
TEXTS, WORDS = 1024, 1000


#: Letters that begin a word and what follows them.
LETTERS = re.compile(r"([^\W\d_]+)([\x00-@\[-`{-\x7f].*)", re.DOTALL)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all items of the spans, one span after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Token ids, as little-endian 32-bit integers, of whole texts.

    Byte-level BPE never merges across a single space between two other
    characters, nor a letter with a sign after it, so stretches between such
    places are encoded once and kept.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token starts with a space, which the vocabulary writes as a letter.
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        #: Signs are looked up after this letter; not if they could belong to an added token.
        self.letter = "a"
        self.letter_ids = len(self.whole([" " + self.letter])[0]) // 4
        self.cuts = not any(LETTERS.match(x.content) for x in self.tokenizer.get_added_tokens_decoder().values())
        self.forget()

    def forget(self) -> None:
        #: Number of each known word; its ids lie in ``ids`` between two ``ends``.
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.odd = np.empty(0, "<u4"), np.zeros(1, np.int64), np.empty(0, bool)

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def after_space(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and their numbers for words with a space before each; none holds or meets another white space at its ends."""
        ids, sizes = [], []
        for some in itertools.batched(words, WORDS):
            # One text of many words costs less than many texts; its ids are cut before each space.
            found = np.frombuffer(self.whole([" " + " ".join(some)])[0], "<u4")
            starts = np.flatnonzero(self.spaced[found])
            if len(starts) == len(some) and starts[0] == 0:
                ids.append(found)
                sizes.append(np.diff(starts, append=len(found)))
            else:
                apart = [np.frombuffer(x, "<u4") for x in self.whole([" " + word for word in some])]
                ids.extend(apart)
                sizes.append(np.array([len(x) for x in apart]))
        return ids, sizes

    def numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of the words, after encoding those that are new."""
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        # Spaces next to other white space are encoded together.
        odd = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        if odd:
            apart = set(odd)
            new = [w for w in new if w not in apart]
        ids, sizes = self.after_space(new)
        self.known.update(zip(itertools.chain(new, odd), itertools.count(len(self.known))))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([*sizes, np.zeros(len(odd), np.int64)]))])
        self.odd = np.concatenate([self.odd, np.zeros(len(new), bool), np.ones(len(odd), bool)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, the number of each word's ids, and which words are not encoded apart."""
        at, rest = [], []
        if self.cuts:
            for k, word in enumerate(words):
                if not word.isalpha() and (cut := LETTERS.fullmatch(word)) and cut[1].isalpha() and not word[-1].isspace():
                    words[k] = cut[1]
                    at.append(k)
                    rest.append(self.letter + cut[2])
        number = self.numbers(words + rest)
        starts, sizes = np.zeros((2, len(words), 2), np.int64)
        every = np.diff(self.ends)[number]
        starts[:, 0], sizes[:, 0] = self.ends[number[: len(words)]], every[: len(words)]
        starts[at, 1], sizes[at, 1] = self.ends[number[len(words) :]] + self.letter_ids, every[len(words) :] - self.letter_ids
        return self.ids[spans(starts.ravel(), sizes.ravel())], sizes.sum(axis=1), self.odd[number[: len(words)]]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null and empty texts have none."""
        for some in itertools.batched(texts, TEXTS):
            some = [text or "" for text in some]
            if len(self.known) > CACHE_ENTRIES:
                self.forget()
            split = pc.split_pattern(pa.array(some, pa.large_string()), " ")
            edges = split.offsets.to_numpy()
            coded = split.flatten().dictionary_encode()
            place = coded.indices.to_numpy()
            ids, sizes, odd = self.pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            # No space stands before a text's first word, which is encoded apart.
            own = sizes[place]
            own[edges[:-1]] = 0
            ids = ids[spans((np.cumsum(sizes) - sizes)[place], own)]
            together = np.logical_or.reduceat(odd[place], edges[:-1]).tolist()
            starts = self.whole([text if all_ else text.partition(" ")[0] for text, all_ in zip(some, together)])
            cuts = np.concatenate([[0], np.cumsum(own)])[edges].tolist()
            for start, all_, a, b in zip(starts, together, cuts, cuts[1:]):
                yield start if all_ else start + ids[a:b].tobytes()


class TokenFileWriter:
    """Appends documents to one file; ``close`` writes the ids and the seek table."""

    def __init__(self, out, width: int):
        self.out, self.width, self.ids, self.table = out, width, [], []
        self.zstd = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        data = tokens.astype(f"<u{self.width}").tobytes()
        frame = self.zstd.compress(data)
        self.out.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = struct.pack("<B", self.width) + np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        rows = [*self.table, (len(ids) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        seek = np.array(rows, "<u4").tobytes() + struct.pack("<IBI", len(rows), 1 << 7, END_MAGIC)
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(seek)) + seek)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, file):
        self.file = file
        file.seek(-9, 2)
        end = file.tell()
        n, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != END_MAGIC:
            raise ValueError("not a seekable token file")
        file.seek(end - 12 * n)
        self.table = np.frombuffer(file.read(12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        file.seek(int(self.starts[-2]) + 8)
        ids = file.read(int(self.table[-1, 0]) - 8)
        self.width, self.ids = ids[0], np.frombuffer(ids[1:], "<i8")
        self.table = self.table[:-1]

    @cached_property
    def position(self) -> dict[int, int]:
        return {i: k for k, i in reversed(list(enumerate(self.ids.tolist())))}

    def at(self, k: int) -> np.ndarray:
        """Token ids of the ``k``-th document; raises ``ValueError`` if its bytes are damaged."""
        self.file.seek(int(self.starts[k]))
        size, length, check = self.table[k].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.file.read(size), max_output_size=max(1, length))
        if len(data) != length or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(data, f"<u{self.width}")

    def document(self, doc_id: int) -> np.ndarray:
        return self.at(self.position[doc_id])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all documents to ``folder`` in ascending id order and list the files.

    ``folder`` is a URI that executors can write to.  The result has a row per
    file: ``part, path, n_docs, n_tokens, start``, with ``start`` the number of
    ids in earlier files.  Each document's ids end with ``end_id``; null and
    empty texts have nothing before it.  Null document ids come first, rows that
    repeat an id stand next to each other.  A task that is run again writes a
    new file, and only the listed ones count.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    # A worker process keeps a broadcast encoder, with the words it knows, for
    # all its tasks here, and frees it when it goes on to other work.
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, total, writer = TaskContext.get().partitionId(), 0, None
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for doc_id, known, ids in zip(batch.id, batch.known, shared.value.encode(batch.text)):
                if writer is None:
                    out = open_file(path, "w")
                    writer = TokenFileWriter(out, width)
                tokens = np.frombuffer(ids + end, "<u4")
                writer.add(int(doc_id) if known else None, tokens)
                total += len(tokens)
        if writer:
            writer.close()
            out.close()
            yield pd.DataFrame({"part": [part], "path": [path], "n_docs": [len(writer.ids)], "n_tokens": [total]})

    id_ = F.col(id_col).cast("long")
    rows = docs.select(id_.alias("order"), F.coalesce(id_, F.lit(0)).alias("id"), id_.isNotNull().alias("known"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "order").sortWithinPartitions("order").drop("order")
    files = Scratch.result(ordered.mapInPandas(write, "part int, path string, n_docs long, n_tokens long"))
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def token_digests(files: DataFrame) -> DataFrame:
    """Read listed files: each document's first id position, number of ids and their checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch.path, batch.start):
                with open_file(path, "r") as f:
                    file = TokenFile(f)
                    rows = []
                    for k, doc_id in enumerate(file.ids.tolist()):
                        tokens = file.at(k)
                        rows.append((None if doc_id == NO_ID else doc_id, start, len(tokens), zlib.crc32(tokens.astype("<u4").tobytes())))
                        start += len(tokens)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    n = max(1, files.count())
    return files.select("path", "start").repartition(n, "path").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and return what a reader finds in them."""
    with Scratch(spark) as scratch:
        files = write_token_files(table(spark, folder, "documents"), f"{scratch.folder}/tokens", tokenizer_path or default_tokenizer())
        return scratch.result(token_digests(files))
