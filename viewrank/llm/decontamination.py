"""Find benchmark passages in documents through suffix arrays, and drop the documents that hold them.

Each task builds suffix arrays over the words of its shards of documents and looks up
every suffix of every benchmark item in them by binary search, word by word, until the
match is as long as it gets. A match counts if it is at least a window long: ten words,
or the whole item if it has fewer. All words of a match are hit.

The benchmark is the query set. It is dealt out in blocks of at most BLOCK_CHARS
characters (a longer item alone), each of which passes over all documents; documents
are neither shuffled nor joined. Words are those of `viewrank.llm.arrays`. Texts that are
null or have no words hold nothing and match nothing. Repeated rows each get their
result. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import slices, word_hashes

WINDOW_WORDS = 10
BLOCK_CHARS = 8_000_000


@dataclass
class SuffixArray:
    """Word positions of a shard in the order of the words that follow, up to the ends of their documents."""

    vocabulary: np.ndarray
    codes: np.ndarray
    stops: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, bounds: np.ndarray, depth: int) -> SuffixArray:
        """Sort by prefix doubling until suffixes differ or agree in `depth` words."""
        vocabulary, codes = np.unique(words, return_inverse=True)
        codes = codes.astype(np.int64) + 1
        stops = np.repeat(bounds[1:], np.diff(bounds))
        places, rank, length = np.arange(len(words)), codes, 1
        order = np.argsort(rank, kind="stable")
        while length < depth:
            ahead = places + length
            further = np.where(ahead < stops, rank[np.minimum(ahead, len(rank) - 1)], 0)
            both = (rank << 32) | further
            order = np.argsort(both, kind="stable")
            ranked = both[order]
            steps = np.concatenate(([1], (np.diff(ranked) != 0).astype(np.int64)))
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(steps)
            length *= 2
            if steps.all():
                break
        return cls(vocabulary, codes, stops, order)

    def narrow(self, low: np.ndarray, high: np.ndarray, offset: int, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Within ranges of suffixes that agree in `offset` words, those whose next word is `code`."""

        def first(least: np.ndarray) -> np.ndarray:
            a, b = low.copy(), high.copy()
            while (active := a < b).any():
                middle = (a + b) // 2
                at = self.order[np.minimum(middle, len(self.order) - 1)]
                ahead = at + offset
                found = np.where(ahead < self.stops[at], self.codes[np.minimum(ahead, len(self.codes) - 1)], 0)
                below = found < least
                a = np.where(active & below, middle + 1, a)
                b = np.where(active & ~below, middle, b)
            return a

        return first(code), first(code + 1)


def find_matches(words: np.ndarray, bounds: np.ndarray, items: np.ndarray, item_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest match that starts at each word of the shard (0: none of a window's length), and the (text, item) pairs that match."""
    longest = np.zeros(len(words), np.int64)
    sizes = np.diff(item_bounds)
    if not len(words) or not len(items):
        return longest, np.zeros(0, np.int64), np.zeros(0, np.int64)
    array = SuffixArray.build(words, bounds, int(sizes.max()))
    at = np.searchsorted(array.vocabulary, items)
    known = array.vocabulary[np.minimum(at, len(array.vocabulary) - 1)] == items
    codes = np.where(known, at + 1, -1)
    item = np.repeat(np.arange(len(sizes)), sizes)
    left = item_bounds[1:][item] - np.arange(len(items))
    window = np.minimum(WINDOW_WORDS, sizes)[item]
    suffix = np.flatnonzero((left >= window) & known)
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(words))
    texts, found = [], []
    for offset in range(int(sizes.max())):
        low, high = array.narrow(low, high, offset, codes[suffix + offset])
        full = high > low
        suffix, low, high = suffix[full], low[full], high[full]
        counts = np.where(offset + 1 >= window[suffix], high - low, 0)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = array.order[np.repeat(low, counts) + within]
        longest[places] = offset + 1
        new = np.repeat(offset + 1 == window[suffix], counts)
        texts.append(np.searchsorted(bounds, places[new], "right") - 1)
        found.append(np.repeat(item[suffix], counts)[new])
        more = (left[suffix] > offset + 1)
        more[more] = codes[suffix[more] + offset + 1] > 0
        suffix, low, high = suffix[more], low[more], high[more]
        if not len(suffix):
            break
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(found)]), axis=1)
    return longest, pairs[0], pairs[1]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Item ids, word hashes and bounds of the items, in blocks of bounded size."""
    rows, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(F.col("text").isNotNull()).toLocalIterator():
        if rows and size + len(row["text"]) > BLOCK_CHARS:
            yield [r["item_id"] or "" for r in rows], *word_hashes([r["text"].encode() for r in rows])
            rows, size = [], 0
        rows.append(row)
        size += len(row["text"])
    if rows:
        yield [r["item_id"] or "" for r in rows], *word_hashes([r["text"].encode() for r in rows])


def search_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `matches` (positions of the hit words of a text as start, end, start, end, ...) and `items` (ids found) to documents."""
    docs = docs.withColumns({"matches": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for block in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs


def _search(block):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, item_bounds = block.value
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"].cast(pa.binary()).to_pylist())
            longest, texts, found = find_matches(words, bounds, items, item_bounds)
            cover = np.zeros(len(words) + 1, np.int64)
            places = np.flatnonzero(longest)
            np.add.at(cover, places, 1)
            np.add.at(cover, places + longest[places], -1)
            matches, names = batch["matches"].to_pylist(), batch["items"].to_pylist()
            for k in np.unique(texts):
                hit = np.cumsum(cover[bounds[k] : bounds[k + 1]]) > 0
                for start, end in zip(matches[k][::2], matches[k][1::2]):
                    hit[start:end] = True
                matches[k] = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).tolist()
            for k, item in zip(texts, found):
                names[k].append(ids[item])
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"matches": pa.array(matches, pa.list_(pa.int32())), "items": pa.array(names, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    own = {name: f"doc_{k}" for k, name in enumerate(docs.columns) if name != "text"}
    found = search_benchmark(docs.withColumnsRenamed(own), benchmark).where(F.size("items") == 0)
    return found.drop("matches", "items").withColumnsRenamed({new: old for old, new in own.items()})


def summarize(found: DataFrame) -> DataFrame:
    """Counts and item digest of each searched document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds = word_hashes(batch["text"].cast(pa.binary()).to_pylist())[1]
            hit = np.array([sum(m[1::2]) - sum(m[::2]) for m in batch["matches"].to_pylist()], np.int64)
            items = [sorted(set(i)) for i in batch["items"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(np.diff(bounds)),
                    "n_hit": pa.array(hit),
                    "n_items": pa.array([len(i) for i in items], pa.int64()),
                    "items_sha256": [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items],
                    "contaminated": pa.array(hit > 0),
                }
            )

    return found.mapInArrow(run, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in all documents under `base`."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return summarize(search_benchmark(docs, spark.read.parquet(f"{base}/benchmark.parquet")))
