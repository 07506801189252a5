"""Packing of tokenized documents into training sequences by the sum-of-squares rule.

Each document is cut into full sequences and a remainder. An open sequence is
known by its fill level alone. A remainder goes to the level that leaves the
smallest sum of squared counts of open sequences per level, which keeps many
different levels on offer and so lets later pieces fill sequences exactly. What is
still open when a task ends is joined and cut again, the last of it into
lengths that are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lakekit.llm.arrow_text import PrefixHash, text_slices
from lakekit.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Follows each document.
END_OF_TEXT = 0
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: Where the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokenizer:
    """Token ids of many texts at once: each distinct word of a batch is encoded once.

    The vocabulary never merges across a single blank between two visible
    characters, so texts are cut there. Words are told apart by a 64-bit hash
    together with their length and some bytes; should two still be confused, texts are encoded one by one.
    """

    def __init__(self, vocabulary: str) -> None:
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        # Byte-level vocabularies write a byte without a visible character as one from 256 on.
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in w): i for w, i in spec["model"]["vocab"].items() if w not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(max(*ranks.values(), *special.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(w) for w in ranks]
        self.sizes[list(special.values())] = [len(t.encode()) for t in special]

    def _ids(self, text: bytes) -> list[int]:
        """Ids of one text; the vocabulary's special tokens count as such where a text spells them."""
        return self.encoding.encode(text.decode(), allowed_special="all")

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Text starts and the blanks that surely stand between two visible characters."""
        blank = np.flatnonzero(data[1:-1] == 32) + 1 if len(data) > 2 else np.zeros(0, np.int64)
        before, after = data[blank - 1], data[blank + 1]
        second, third = data[np.maximum(blank - 2, 0)], data[np.maximum(blank - 3, 0)]
        # White space beyond ASCII starts with byte C2, E1, E2 or E3.
        wide = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
        visible = ((before > 32) & (before < 127)) | ((before > 127) & ~wide[second] & ~wide[third])
        visible &= ((after > 32) & (after < 127)) | ((after > 127) & ~wide[after])
        return np.union1d(blank[visible], offsets[:-1][np.diff(offsets) > 0])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data))
        key = PrefixHash(data).of(start, end)
        _, first, word = np.unique(key, return_index=True, return_inverse=True)
        same = (end - start == (end - start)[first][word]) & (data[end - 1] == data[end[first][word] - 1])
        same &= data[np.minimum(start + 1, end - 1)] == data[np.minimum(start + 1, end - 1)[first][word]]
        if not same.all():
            texts = [self._ids(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return np.array([i for ids in texts for i in ids], np.uint32), np.cumsum([0, *map(len, texts)])
        # The distinct words in a row, their ids, and which ids belong to which word.
        size = (end - start)[first]
        ends = np.cumsum(size)
        at = np.repeat(start[first] - ends + size, size) + np.arange(ends[-1])
        # The first word of a text may lack a blank before it and the last may end in one: neither may join a neighbour.
        bounds = np.unique(offsets)
        opens, closes = np.isin(start[first], bounds), np.isin(end[first], bounds)
        cuts = np.unique(np.concatenate([(ends - size)[opens], ends[closes], ends[-1:]]))
        raw, at = data[at].tobytes(), 0
        ids = []
        for cut in cuts:
            ids += self._ids(raw[at:cut])
            at = cut
        ids = np.array(ids, np.uint32)
        covered = np.cumsum(self.sizes[ids])
        stop = np.searchsorted(covered, ends, "right")
        count = np.diff(stop, prepend=0)
        n = count[word]
        total = np.cumsum(n)
        out = ids[np.repeat((stop - count)[word] - total + n, n) + np.arange(total[-1])]
        return out, np.append(0, total)[np.searchsorted(start, offsets)]


class SumOfSquares:
    """Open sequences by fill level; each holds its pieces as (document, start, ids, document's tokens)."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open: list[list[list[tuple]]] = [[] for _ in range(capacity)]
        self.counts = np.zeros(capacity + 1, np.int64)

    def add(self, piece: tuple, size: int) -> list[tuple] | None:
        """Place a piece; returns the sequence if that fills it."""
        left = self.counts[: self.capacity - size + 1]
        # Moving one sequence from level h to h + size changes the sum of squares by this much.
        change = 2 * (self.counts[size:] - left) + 2
        change[-1] = 1 - 2 * left[-1]  # a full sequence is no longer counted
        change[left == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[size] + 1  # a new sequence
        level = int(np.argmin(change))
        held = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        held.append(piece)
        if level + size == self.capacity:
            return held
        self.open[level + size].append(held)
        self.counts[level + size] += 1
        return None

    def rest(self) -> Iterator[list[tuple]]:
        """The open sequences' pieces, joined and cut anew: full sequences, then powers of two."""
        pieces = [p for level in reversed(self.open) for held in level for p in held]
        total = sum(len(p[2]) for p in pieces) // 4
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << b for b in reversed(range(self.capacity.bit_length())) if (total % self.capacity) >> b & 1]
        pieces.reverse()
        for size in sizes:
            held = []
            while size:
                doc, start, ids, tokens = pieces.pop()
                n = min(size, len(ids) // 4)
                held.append((doc, start, ids[: 4 * n], tokens))
                if 4 * n < len(ids):
                    pieces.append((doc, start + n, ids[4 * n :], tokens))
                size -= n
            yield held


def _table(sequences: list[tuple[int, list[tuple]]]) -> pa.RecordBatch:
    rows = []
    for sequence, held in sequences:
        offset = 0
        for doc, start, ids, tokens in held:
            rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), tokens, sequence, offset))
            offset += len(ids) // 4
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which sequence.

    ``vocabulary`` is the JSON file of a byte-level BPE tokenizer, at the same
    path on every executor. A document's tokens are its text's ids and one
    end-of-text id, so a null or empty text has one token. ``ids_crc32`` is the
    checksum of a piece's ids as little-endian 32-bit integers. Each task packs
    its own rows; other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, levels = WordTokenizer(vocabulary), SumOfSquares(capacity)
        sequence = TaskContext.get().partitionId() << 40
        full: list[tuple[int, list[tuple]]] = []
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, at = tokenizer.encode(data, offsets)
                for row in range(first, end):
                    own = ids[at[row - first] : at[row - first + 1]].astype("<u4").tobytes() + END_OF_TEXT.to_bytes(4, "little")
                    tokens = len(own) // 4
                    for start in range(0, tokens, capacity):
                        piece = (names[row], start, own[4 * start : 4 * (start + capacity)], tokens)
                        size = min(capacity, tokens - start)
                        held = [piece] if size == capacity else levels.add(piece, size)
                        if held:
                            full.append((sequence, held))
                            sequence += 1
                yield _table(full)
                full = []
        yield _table([(sequence + i, held) for i, held in enumerate(levels.rest())])

    return docs.select(id_col, text_col).mapInArrow(pack, PIECES).withColumnRenamed("doc_id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens with the vocabulary that TOKENIZER_DIR holds."""
    return pack_documents(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
