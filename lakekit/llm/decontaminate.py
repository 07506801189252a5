"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ten words of a test item is a pattern. A cursor stands at the end
of a window of words and looks up the window's last two words: a shift table
says how many positions can be skipped because no pattern ends there. Where
nothing can be skipped, the hash of the window selects the patterns to compare
with, and a comparison of the words themselves confirms an occurrence. Many
cursors advance together, so the scan runs on arrays.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.arrow_text import PrefixHash, mix, runs_of, text_slices
from lakekit.llm.storage import stored, with_row_key
from lakekit.sources.tables import read_table

WINDOW = 10
#: Text of the test items that one scan searches for; more items take more scans.
PATTERN_BYTES = 32 << 20
#: Words that one cursor passes over.
LANE = 256
_SHIFT_BITS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are made of digits, letters and everything beyond ASCII.
_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


class Words:
    """The words of some texts: where they lie, their hashes, and where each text's words start."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = _LOWER[data]
        self.start, self.end = runs_of(_IN_WORD[data], offsets)
        self.hash = PrefixHash(self.data).of(self.start, self.end)
        self.text = np.searchsorted(self.start, offsets)

    def string(self, first: int, end: int) -> bytes:
        """Some consecutive words, joined by one blank."""
        return b" ".join(self.data[self.start[i] : self.end[i]].tobytes() for i in range(first, end))


class Patterns:
    """Patterns of one length in words: a shift table and hash buckets."""

    def __init__(self, width: int, found: dict[bytes, set], hashes: dict[bytes, np.ndarray]) -> None:
        self.width, self.block = width, min(2, width)
        strings = list(found)
        words = np.array([hashes[s] for s in strings], np.uint64).reshape(len(strings), width)
        self.shift = np.full(1 << _SHIFT_BITS, width - self.block + 1, np.int64)
        for i in range(width - self.block, -1, -1):
            at = self._slot(words[:, i], words[:, i + self.block - 1])
            np.minimum.at(self.shift, at, width - self.block - i)
        key = self._window(words.T)
        order = np.argsort(key)
        self.keys = key[order]
        self.strings = [strings[i] for i in order]
        self.items = [found[s] for s in self.strings]

    @staticmethod
    def _slot(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (mix(first * np.uint64(3) + last) >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    @staticmethod
    def _window(words: np.ndarray) -> np.ndarray:
        key = np.zeros(words.shape[1], np.uint64)
        for w in words:
            key = mix(key + w)
        return key

    def find(self, words: Words) -> Iterator[tuple[int, set]]:
        """First word of each occurrence, and the items that hold the pattern."""
        n, width = len(words.hash), self.width
        if n < width:
            return
        last = np.arange(width - 1, n)
        jump = np.zeros(n, np.int64)
        jump[width - 1 :] = self.shift[self._slot(words.hash[last - self.block + 1], words.hash[last])]
        # Cursors start at the first window of every text and of every lane inside it.
        size = np.maximum(np.diff(words.text) - width + 1, 0)
        lanes = -(-size // LANE)
        text = np.repeat(np.arange(len(size)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        cursor = words.text[text] + width - 1 + nth * LANE
        stop = np.minimum(cursor + LANE, words.text[text + 1])
        hits = []
        while len(cursor):
            step = jump[cursor]
            hits.append(cursor[step == 0])
            cursor = cursor + np.maximum(step, 1)
            on = cursor < stop
            cursor, stop = cursor[on], stop[on]
        first = np.concatenate(hits) - width + 1 if hits else np.zeros(0, np.int64)
        key = self._window(np.stack([words.hash[first + i] for i in range(width)]))
        low, high = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
        for i in np.flatnonzero(high > low):
            string = words.string(int(first[i]), int(first[i]) + width)
            for k in range(int(low[i]), int(high[i])):
                if self.strings[k] == string:
                    yield int(first[i]), self.items[k]


def build_patterns(items: list[tuple[str, str]]) -> list[Patterns]:
    """Patterns of all items, grouped by length: ten words, or all words of a shorter item."""
    found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    hashes: dict[bytes, np.ndarray] = {}
    for name, text in items:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        words = Words(raw, np.array([0, len(raw)]))
        n = len(words.hash)
        width = min(n, WINDOW)
        for i in range(n - width + 1 if n else 0):
            string = words.string(i, i + width)
            found[width][string].add(name)
            hashes[string] = words.hash[i : i + width]
    return [Patterns(width, strings, hashes) for width, strings in sorted(found.items())]


def _scan(docs: DataFrame, patterns: Broadcast) -> DataFrame:
    """Per document: number of words, the positions of those hit, and the items found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: list[Patterns] = pickle.loads(patterns.value)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                hit = np.zeros(len(words.hash), bool)
                items: dict[int, set] = defaultdict(set)
                for group in groups:
                    for at, names in group.find(words):
                        hit[at : at + group.width] = True
                        items[int(np.searchsorted(words.text, at, "right")) - 1] |= names
                rows = range(end - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(words.text)),
                        pa.array([np.flatnonzero(hit[words.text[i] : words.text[i + 1]]) if i in items else [] for i in rows], pa.list_(pa.int64())),
                        pa.array([sorted(items[i]) if i in items else [] for i in rows], pa.list_(pa.string())),
                    ],
                    ["id", "n_words", "hits", "items"],
                )

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, n_words long, hits array<long>, items array<string>")


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    pattern_bytes: int = PATTERN_BYTES,
) -> DataFrame:
    """Per document: words, words inside any occurrence of a test window, and the items found.

    Texts are lower-cased in A-Z; a word is a run of digits, letters and
    characters beyond ASCII. A window is ten consecutive words of an item, or
    all words of a shorter one; an item without words is never found, and a
    null text has no words. The items are read in shares of ``pattern_bytes``
    at most, each searched in a scan of its own, so what a task holds does not
    grow with the benchmark. Every row gives one,
    also where ids are missing or repeated; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + 2 * total // pattern_bytes
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"))
    texts = docs.select(row.alias("id"), F.col(text_col).alias("text"))
    if shares > 1:  # all scans must see the same keys
        texts = stored(texts, "texts")
    scans = None
    for share in range(shares):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(shares)) == share)
        patterns = spark.sparkContext.broadcast(cloudpickle.dumps(build_patterns([tuple(r) for r in own.collect()])))
        found = _scan(texts, patterns)
        scans = found if scans is None else scans.union(found)
    merged = scans.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select(
        F.col("id.id").alias(id_col),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "items",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any words of a test window, all columns kept."""
    keyed, key = with_row_key(docs)
    found = contamination(keyed, benchmark, key, text_col).where("contaminated").select(key)
    return keyed.join(found, key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all documents for passages of the benchmark."""
    return contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("items")
